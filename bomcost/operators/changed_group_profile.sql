-- Profile of each changed key in the current snapshot (top 100).
WITH d AS (
    SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM pri WHERE pri_newcostchk = 'Y1'
    EXCEPT
    SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM pri_prev WHERE pri_newcostchk = 'Y1'
),
k AS (SELECT DISTINCT pri_customerid, pri_assy FROM d)
SELECT l.pri_customerid, l.pri_assy,
    count(*) AS new_y1_rows, count(DISTINCT l.pri_part) AS distinct_part_count,
    min(l.pri_date) AS min_pri_date, max(l.pri_date) AS max_pri_date
FROM pri l JOIN k ON l.pri_customerid = k.pri_customerid AND l.pri_assy = k.pri_assy
WHERE l.pri_newcostchk = 'Y1'
GROUP BY l.pri_customerid, l.pri_assy
ORDER BY new_y1_rows DESC, l.pri_customerid NULLS FIRST, l.pri_assy NULLS FIRST
LIMIT 100
