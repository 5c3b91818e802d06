-- Y1 lines, keys, largest key and diff size in each snapshot.
WITH n AS (SELECT * FROM pri WHERE pri_newcostchk = 'Y1'),
o AS (SELECT * FROM pri_prev WHERE pri_newcostchk = 'Y1'),
fwd AS (SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM n EXCEPT SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM o),
bwd AS (SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM o EXCEPT SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM n)
SELECT 'y1_rows' AS metric, (SELECT count(*) FROM n) AS new_value, (SELECT count(*) FROM o) AS old_value
UNION ALL
SELECT 'y1_keys',
    (SELECT count(*) FROM (SELECT DISTINCT pri_customerid, pri_assy FROM n WHERE pri_customerid IS NOT NULL AND pri_assy IS NOT NULL)),
    (SELECT count(*) FROM (SELECT DISTINCT pri_customerid, pri_assy FROM o WHERE pri_customerid IS NOT NULL AND pri_assy IS NOT NULL))
UNION ALL
SELECT 'largest_group',
    (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM n GROUP BY pri_customerid, pri_assy)),
    (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM o GROUP BY pri_customerid, pri_assy))
UNION ALL
SELECT 'diff_rows', (SELECT count(*) FROM fwd), (SELECT count(*) FROM bwd)
