-- Y1 assemblies whose lines use more than one unit (top 50).
SELECT pri_customerid, pri_assy, c_rows, distinct_um FROM (
    SELECT pri_customerid, pri_assy, count(*) AS c_rows, count(DISTINCT pri_um) AS distinct_um
    FROM pri WHERE pri_newcostchk = 'Y1'
    GROUP BY pri_customerid, pri_assy
    HAVING count(DISTINCT pri_um) > 1
)
ORDER BY c_rows DESC, pri_customerid NULLS FIRST, pri_assy NULLS FIRST
LIMIT 50
