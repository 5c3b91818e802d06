-- Distinct rounded assembly prices over Y2 lines.
SELECT DISTINCT pri_customerid, pri_assy, CAST(round(pri_clcost, 6) AS DECIMAL(18, 6)) AS price
FROM pri WHERE pri_newcostchk = 'Y2'
