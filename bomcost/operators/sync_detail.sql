-- The master-price rows behind the asp sync count, with expected, current and difference.
WITH a AS (
    SELECT DISTINCT pri_customerid, pri_assy, CAST(round(pri_clcost, 6) AS DECIMAL(18, 6)) AS expected_price
    FROM pri WHERE pri_newcostchk = 'Y2'
)
SELECT a.pri_customerid, a.pri_assy, a.expected_price,
    CAST(round(t.asp_purprice, 6) AS DECIMAL(18, 6)) AS current_price,
    CAST(a.expected_price - CAST(round(t.asp_purprice, 6) AS DECIMAL(18, 6)) AS DECIMAL(19, 6)) AS diff
FROM a LEFT JOIN asp t ON t.asp_id = a.pri_customerid AND t.asp_vendormaterialno = a.pri_assy
WHERE t.asp_id IS NULL OR round(t.asp_purprice, 6) IS DISTINCT FROM a.expected_price
