-- Inner price table after publishing the unambiguous Y2 prices.
WITH prices AS (
    SELECT pri_customerid, pri_assy, count(DISTINCT p) + max(CASE WHEN p IS NULL THEN 1 ELSE 0 END) AS n, min(p) AS p
    FROM (SELECT DISTINCT pri_customerid, pri_assy, CAST(round(pri_clcost, 6) AS DECIMAL(18, 6)) AS p
          FROM pri WHERE pri_newcostchk = 'Y2')
    GROUP BY ALL
),
usable AS (SELECT * FROM prices WHERE n = 1 AND pri_customerid IS NOT NULL AND pri_assy IS NOT NULL),
j AS (
    SELECT a.*, u.p, u.pri_customerid IS NOT NULL AND round(a.aspnum_price, 6) IS DISTINCT FROM u.p AS changed
    FROM aspnum a LEFT JOIN usable u ON u.pri_customerid = a.aspnum_id AND u.pri_assy = a.aspnum_num
)
SELECT aspnum_id, aspnum_num,
    CASE WHEN changed THEN p ELSE aspnum_price END AS aspnum_price,
    CASE WHEN changed THEN CAST(p AS VARCHAR) ELSE aspnum_pricecal END AS aspnum_pricecal,
    CASE WHEN changed THEN '臺幣' ELSE aspnum_currency END AS aspnum_currency,
    changed
FROM j
