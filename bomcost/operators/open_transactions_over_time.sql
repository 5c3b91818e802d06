WITH distinct_rows AS (
  SELECT DISTINCT sample_ts, session_id, status, open_transaction_count FROM sessions
), numbers AS (
  SELECT sample_ts, row_number() OVER (ORDER BY sample_ts) AS n FROM (SELECT DISTINCT sample_ts FROM sessions)
), holders AS (
  SELECT *, n - row_number() OVER (PARTITION BY session_id ORDER BY n) AS run
  FROM distinct_rows JOIN numbers USING (sample_ts) WHERE open_transaction_count > 0
), held AS (
  SELECT *, min(sample_ts) OVER (PARTITION BY session_id, run) AS since FROM holders
), counts AS (
  SELECT sample_ts, count(session_id) AS holding, count(*) FILTER (status = 'sleeping') AS idle,
    coalesce(sum(open_transaction_count), 0)::BIGINT AS transactions, min(since) AS oldest
  FROM numbers LEFT JOIN held USING (sample_ts) GROUP BY sample_ts
)
SELECT *, holding = (SELECT max(holding) FROM counts) FROM counts
