-- Lines per costing mode.
SELECT pri_newcostchk, count(*) AS rows_count FROM pri GROUP BY pri_newcostchk
