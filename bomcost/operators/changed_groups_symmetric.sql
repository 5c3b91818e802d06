-- Keys whose Y1 lines differ in either direction between the snapshots.
WITH f AS (
    SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM pri WHERE pri_newcostchk = 'Y1'
    EXCEPT
    SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM pri_prev WHERE pri_newcostchk = 'Y1'
),
b AS (
    SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM pri_prev WHERE pri_newcostchk = 'Y1'
    EXCEPT
    SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM pri WHERE pri_newcostchk = 'Y1'
)
SELECT pri_customerid, pri_assy FROM f
UNION
SELECT pri_customerid, pri_assy FROM b
