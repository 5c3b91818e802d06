-- Master price table after regular publication of Y2 totals (unrounded, NULL-blind).
WITH totals AS (
    SELECT pri_customerid, pri_assy, count(DISTINCT pri_clcost) AS n, min(pri_clcost) AS v
    FROM pri WHERE pri_newcostchk = 'Y2' GROUP BY ALL
),
usable AS (SELECT * FROM totals WHERE n = 1 AND pri_customerid IS NOT NULL AND pri_assy IS NOT NULL),
j AS (
    SELECT a.*, CAST(round(u.v, 6) AS DECIMAL(18, 6)) AS p, coalesce(a.asp_purprice <> u.v, false) AS changed
    FROM asp a LEFT JOIN usable u ON u.pri_customerid = a.asp_id AND u.pri_assy = a.asp_vendormaterialno
)
SELECT asp_id, asp_vendormaterialno,
    CASE WHEN changed THEN p ELSE asp_purprice END AS asp_purprice,
    CASE WHEN changed THEN CAST(p AS VARCHAR) ELSE asp_pricecal END AS asp_pricecal,
    CASE WHEN changed THEN '臺幣' ELSE asp_currency END AS asp_currency,
    CASE WHEN changed THEN 'S' ELSE asp_location END AS asp_location,
    CASE WHEN changed THEN '系統更新' ELSE asp_user END AS asp_user,
    changed
FROM j
