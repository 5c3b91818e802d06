-- Post-run report: ambiguity, stale lines and both sync counts, with alerts.
WITH report AS (
SELECT 'price_conflicts' AS check_name, count(*) AS rows_count FROM (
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
)
UNION ALL
SELECT item, rows_count FROM (
WITH l AS (
    SELECT *,
        CAST(pri_tbprice * 1000000 AS HUGEINT) AS pu,
        CAST(pri_perqty * 1000000 AS HUGEINT) AS qu,
        CAST(pri_cost * 1000000 AS HUGEINT) AS cu0,
        CAST(pri_clcost * 1000000 AS HUGEINT) AS tu0,
        coalesce(pri_newcostchk = 'Y2', false) AS y2,
        coalesce(pri_newcostchk = 'Y1', false) AS y1,
        coalesce(pri_part IS NOT NULL AND pri_firstname IS NOT NULL
                 AND NOT starts_with(pri_part, '不良率') AND NOT starts_with(pri_part, '佣金')
                 AND NOT ends_with(pri_part, '才') AND NOT starts_with(pri_firstname, '其'), false) AS ordinary,
        coalesce(starts_with(pri_part, '不良率'), false) AS defect_rate,
        coalesce(ends_with(pri_part, '才'), false) AS volume,
        coalesce(pri_part IS NOT NULL AND NOT ends_with(pri_part, '才')
                 AND NOT starts_with(pri_part, '包') AND NOT starts_with(pri_part, '裝')
                 AND NOT starts_with(pri_part, '運') AND NOT starts_with(pri_part, '不')
                 AND NOT starts_with(pri_part, '調'), false) AS in_base,
        coalesce(pri_part IS NOT NULL AND NOT starts_with(pri_part, '不良率'), false) AS not_defect_rate,
        (pri_customerid IS NOT NULL AND pri_assy IS NOT NULL AND pri_customer IS NOT NULL
         AND pri_date IS NOT NULL AND pri_length IS NOT NULL) AS k5_ok,
        (pri_customerid IS NOT NULL AND pri_assy IS NOT NULL) AS k2_ok,
        coalesce(pri_um = 'Feet', false) AS feet,
        sign(CAST(pri_tbprice * 1000000 AS HUGEINT) * CAST(pri_perqty * 1000000 AS HUGEINT))
            * ((2 * abs(CAST(pri_tbprice * 1000000 AS HUGEINT) * CAST(pri_perqty * 1000000 AS HUGEINT)) + 1000000) // 2000000) AS r1
    FROM pri
),
base AS (SELECT pri_customerid, pri_assy, pri_customer, pri_date, pri_length, sum(cu0) FILTER (WHERE in_base) AS b FROM l WHERE y2 AND k5_ok GROUP BY ALL),
s AS (
    SELECT l.*,
        CASE WHEN l.y2 AND l.defect_rate AND l.k5_ok
             THEN sign(base.b * l.pu * l.qu) * ((2 * abs(base.b * l.pu * l.qu) + 1000000000000) // 2000000000000) END AS r2,
        CASE WHEN l.y2 AND l.volume THEN sign(l.pu) * sign(l.qu) * ((2 * abs(l.pu * 1000000) + abs(l.qu)) // (2 * abs(l.qu))) END AS r3
    FROM l LEFT JOIN base USING (pri_customerid, pri_assy, pri_customer, pri_date, pri_length)
),
a AS (SELECT DISTINCT pri_customerid, pri_assy, pri_clcost FROM pri WHERE pri_newcostchk = 'Y2'),
inner_stale AS (
    SELECT count(*) AS n FROM a LEFT JOIN aspnum t ON t.aspnum_id = a.pri_customerid AND t.aspnum_num = a.pri_assy
    WHERE t.aspnum_id IS NULL OR round(t.aspnum_price, 6) IS DISTINCT FROM round(a.pri_clcost, 6)
)
SELECT 'remaining_pri_cost' AS item, count(*) FILTER (WHERE y2 AND ordinary AND cu0 <> r1) AS rows_count FROM s
UNION ALL SELECT 'remaining_bad_rate', count(*) FILTER (WHERE cu0 <> r2) FROM s
UNION ALL SELECT 'remaining_cai', count(*) FILTER (WHERE cu0 <> r3) FROM s
UNION ALL SELECT 'remaining_aspnum', n FROM inner_stale
)
UNION ALL
SELECT target_table, not_synced_rows FROM (
WITH a AS (
    SELECT DISTINCT pri_customerid, pri_assy, round(pri_clcost, 6) AS p
    FROM pri WHERE pri_newcostchk = 'Y2'
),
on_asp AS (
    SELECT count(*) FILTER (WHERE t.asp_id IS NULL OR round(t.asp_purprice, 6) IS DISTINCT FROM a.p) AS n
    FROM a LEFT JOIN asp t ON t.asp_id = a.pri_customerid AND t.asp_vendormaterialno = a.pri_assy
),
on_aspnum AS (
    SELECT count(*) FILTER (WHERE t.aspnum_id IS NULL OR round(t.aspnum_price, 6) IS DISTINCT FROM a.p) AS n
    FROM a LEFT JOIN aspnum t ON t.aspnum_id = a.pri_customerid AND t.aspnum_num = a.pri_assy
)
SELECT 'asp' AS target_table, CAST(n AS BIGINT) AS not_synced_rows FROM on_asp
UNION ALL
SELECT 'aspnum', CAST(n AS BIGINT) FROM on_aspnum
)
)
SELECT check_name, CAST(rows_count AS BIGINT) AS rows_count, rows_count > 0 AS alert FROM report
