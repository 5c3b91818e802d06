-- Y1 lines quoted strictly after 2026-06-01, and their keys.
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
SELECT count(*) AS rows_count,
    count(DISTINCT CASE WHEN pri_customerid IS NOT NULL AND pri_assy IS NOT NULL THEN (pri_customerid, pri_assy) END) AS group_count
FROM p WHERE quote_date > DATE '2026-06-01'
