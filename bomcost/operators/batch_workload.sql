WITH samples AS (
  SELECT DISTINCT session_id, sample_ts, cpu_time, logical_reads, writes, total_elapsed_time, batch_text FROM requests
), marked AS (
  SELECT *, coalesce(sample_ts - to_milliseconds(total_elapsed_time) > lag(sample_ts) OVER w, true) AS fresh
  FROM samples WINDOW w AS (PARTITION BY session_id ORDER BY sample_ts)
), numbered AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY session_id ORDER BY sample_ts) AS request FROM marked
), runs AS (
  SELECT max_by(cpu_time, sample_ts) AS cpu, max_by(logical_reads, sample_ts) AS lr, max_by(writes, sample_ts) AS w,
    max_by(total_elapsed_time, sample_ts) AS ms,
    max_by(batch_text, sample_ts) FILTER (batch_text IS NOT NULL) AS batch
  FROM numbered GROUP BY session_id, request
), evened AS (
  SELECT trim(regexp_replace(regexp_replace(
    translate(batch, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS batch, cpu, lr, w, ms
  FROM runs
)
SELECT batch, count(*), sum(cpu)::BIGINT, sum(lr)::BIGINT, sum(w)::BIGINT, max(ms) FROM evened GROUP BY batch
