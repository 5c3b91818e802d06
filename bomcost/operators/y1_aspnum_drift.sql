-- Unrounded, NULL-blind count of distinct Y1 totals that differ from the inner price table.
WITH a AS (SELECT DISTINCT pri_customerid, pri_assy, pri_clcost FROM pri WHERE pri_newcostchk = 'Y1')
SELECT count(*) AS drift_rows
FROM a JOIN aspnum t ON t.aspnum_id = a.pri_customerid AND t.aspnum_num = a.pri_assy
WHERE t.aspnum_price <> a.pri_clcost
