-- Keys with at least one new or changed Y1 line since the previous snapshot.
WITH d AS (
    SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM pri WHERE pri_newcostchk = 'Y1'
    EXCEPT
    SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM pri_prev WHERE pri_newcostchk = 'Y1'
)
SELECT DISTINCT pri_customerid, pri_assy FROM d
