-- Each override key's prices in the Y2 lines and both price tables, with row counts.
WITH keys AS (SELECT DISTINCT asp_id AS k1, asp_vendormaterialno AS k2 FROM price_overrides)
SELECT pri_customerid, pri_assy, 'pri' AS src, CAST(round(pri_clcost, 6) AS DECIMAL(18, 6)) AS price, count(*) AS rows_count
FROM pri JOIN keys ON k1 = pri_customerid AND k2 = pri_assy
WHERE pri_newcostchk = 'Y2' GROUP BY ALL
UNION ALL
SELECT asp_id, asp_vendormaterialno, 'asp', CAST(round(asp_purprice, 6) AS DECIMAL(18, 6)), count(*)
FROM asp JOIN keys ON k1 = asp_id AND k2 = asp_vendormaterialno GROUP BY ALL
UNION ALL
SELECT aspnum_id, aspnum_num, 'aspnum', CAST(round(aspnum_price, 6) AS DECIMAL(18, 6)), count(*)
FROM aspnum JOIN keys ON k1 = aspnum_id AND k2 = aspnum_num GROUP BY ALL
