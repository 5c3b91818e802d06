-- Y2 keys whose lines carry several rounded totals, or NULL mixed with non-NULL totals.
SELECT pri_customerid, pri_assy,
    count(*) AS pri_rows,
    count(DISTINCT round(pri_clcost, 6)) AS distinct_nonnull_prices,
    count(*) FILTER (WHERE pri_clcost IS NULL) AS null_price_rows,
    CAST(min(round(pri_clcost, 6)) AS DECIMAL(18, 6)) AS min_price,
    CAST(max(round(pri_clcost, 6)) AS DECIMAL(18, 6)) AS max_price
FROM pri
WHERE pri_newcostchk = 'Y2'
GROUP BY pri_customerid, pri_assy
HAVING count(DISTINCT round(pri_clcost, 6)) > 1
    OR (count(*) FILTER (WHERE pri_clcost IS NULL) > 0 AND count(*) FILTER (WHERE pri_clcost IS NULL) < count(*))
