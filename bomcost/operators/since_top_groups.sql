-- Per key, Y1 lines quoted after 2026-06-01 (top 100).
WITH l AS (
    SELECT *, trim(pri_date) AS d FROM pri WHERE pri_newcostchk = 'Y1'
),
p AS (
    SELECT *,
        CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(d, '%Y/%m/%d') AS DATE)
             WHEN regexp_full_match(d, '[0-9]{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE)
        END AS quote_date
    FROM l
)
SELECT pri_customerid, pri_assy, count(*) AS rows_count,
    min(quote_date) AS min_pri_date, max(quote_date) AS max_pri_date,
    count(DISTINCT pri_part) AS distinct_part_count
FROM p WHERE quote_date > DATE '2026-06-01'
GROUP BY pri_customerid, pri_assy
ORDER BY rows_count DESC, pri_customerid NULLS FIRST, pri_assy NULLS FIRST
LIMIT 100
