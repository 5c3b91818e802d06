-- The first 200 Y1 line versions in the current snapshot but not in the previous one.
WITH d AS (
    SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM pri WHERE pri_newcostchk = 'Y1'
    EXCEPT
    SELECT pri_nbr, pri_customerid, pri_assy, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_date FROM pri_prev WHERE pri_newcostchk = 'Y1'
),
r AS (
    SELECT CAST(row_number() OVER (ORDER BY pri_customerid NULLS FIRST, pri_assy NULLS FIRST,
                                   pri_nbr NULLS FIRST) AS INTEGER) AS rank, *
    FROM d
)
SELECT * FROM r WHERE rank <= 200
