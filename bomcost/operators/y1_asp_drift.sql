-- Unrounded, NULL-blind count of distinct Y1 totals that differ from the master price.
WITH a AS (SELECT DISTINCT pri_customerid, pri_assy, pri_clcost FROM pri WHERE pri_newcostchk = 'Y1')
SELECT count(*) AS drift_rows
FROM a JOIN asp t ON t.asp_id = a.pri_customerid AND t.asp_vendormaterialno = a.pri_assy
WHERE t.asp_purprice <> a.pri_clcost
