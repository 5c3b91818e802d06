-- Exact Y1 roll-up terms over pri, money in integer millionths (HUGEINT).
-- round(n / d) below is half away from zero: sign(n) * sign(d) * ((2|n| + |d|) // 2|d|).
WITH l AS (
    SELECT pri_nbr, pri_customerid, pri_assy, pri_costflag,
        CAST(pri_tbprice * 1000000 AS HUGEINT) AS pu,
        CAST(pri_perqty * 1000000 AS HUGEINT) AS qu,
        CAST(pri_cost * 1000000 AS HUGEINT) AS cu,
        CAST(pri_clcost * 1000000 AS HUGEINT) AS tu,
        pri_tbprice, pri_perqty, pri_clcost,
        coalesce(pri_newcostchk = 'Y1', false) AS y1,
        (pri_customerid IS NOT NULL AND pri_assy IS NOT NULL) AS k2_ok,
        coalesce(pri_um = 'Feet', false) AS feet,
        coalesce(pri_part IS NOT NULL AND NOT starts_with(pri_part, '不良'), false) AS not_defect,
        coalesce(starts_with(pri_part, '不良'), false) AS defect,
        coalesce(pri_part IS NOT NULL AND substr(pri_part, 1, 2) NOT IN ('不良', '加工', '編織'), false) AS material,
        coalesce(starts_with(pri_part, '加工'), false) AS processing,
        coalesce(starts_with(pri_part, '編織'), false) AS braiding
    FROM pri
),
terms AS (
    SELECT pri_customerid, pri_assy,
        count(*) FILTER (WHERE y1) AS y1_lines,
        count(*) FILTER (WHERE y1 AND not_defect) AS s_lines,
        sum(cu) FILTER (WHERE y1 AND not_defect) AS s,
        count(*) FILTER (WHERE y1 AND material) AS mat_lines,
        sum(cu) FILTER (WHERE y1 AND material) AS mat_cost,
        sum(qu) FILTER (WHERE y1 AND material) AS mat_qty,
        count(*) FILTER (WHERE y1 AND processing) AS proc_lines,
        sum(cu) FILTER (WHERE y1 AND processing) AS c3,
        count(*) FILTER (WHERE y1 AND braiding) AS braid_lines,
        sum(cu) FILTER (WHERE y1 AND braiding) AS c4,
        count(*) FILTER (WHERE y1) AS unit_lines,
        coalesce(bool_or(feet) FILTER (WHERE y1), false) AS has_feet,
        coalesce(bool_or(NOT feet) FILTER (WHERE y1), false) AS has_other
    FROM l GROUP BY pri_customerid, pri_assy
),
cpairs AS (
    SELECT pri_customerid, pri_assy, pri_tbprice, pri_perqty, pu, qu, count(*) AS m
    FROM l WHERE y1 AND k2_ok AND defect GROUP BY ALL
),
c1 AS (
    SELECT t.pri_customerid, t.pri_assy, p.pri_tbprice AS defect_price, p.pri_perqty AS defect_qty,
        coalesce(p.m, 0) AS defect_lines,
        p.m * t.s * p.pu * p.qu AS clsum18
    FROM terms t LEFT JOIN cpairs p ON p.pri_customerid = t.pri_customerid AND p.pri_assy = t.pri_assy
    WHERE t.s_lines > 0
),
vals AS (
    SELECT t.pri_customerid, t.pri_assy, t.y1_lines, u.feet,
        CASE WHEN t.pri_customerid IS NOT NULL AND t.pri_assy IS NOT NULL
                  AND t.mat_lines > 0 AND t.proc_lines > 0 AND t.braid_lines > 0
             THEN (c1.clsum18 + (t.c3 + t.c4) * 1000000000000) * t.mat_qty + t.mat_cost * 1000000000000000000
        END AS n,
        t.mat_qty AS d
    FROM terms t
    LEFT JOIN c1 ON c1.pri_customerid = t.pri_customerid AND c1.pri_assy = t.pri_assy
    JOIN (SELECT true AS feet UNION ALL SELECT false) u
      ON (u.feet AND t.has_feet) OR (NOT u.feet AND t.has_other)
    WHERE t.unit_lines > 0
),
cands AS (
    SELECT DISTINCT pri_customerid, pri_assy, y1_lines,
        CASE WHEN n IS NULL THEN NULL
             WHEN feet THEN sign(n) * sign(d) * ((2 * abs(n * 100000) + abs(d * 328084)) // (2 * abs(d * 328084)))
             ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d)))
        END AS v18,
        CASE WHEN n IS NULL THEN NULL
             WHEN feet THEN sign(n) * sign(d) * ((2 * abs(n * 100000) + abs(d * 328084000000000000))
                                                // (2 * abs(d * 328084000000000000)))
             ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d * 1000000000000)) // (2 * abs(d * 1000000000000)))
        END AS r6u
    FROM vals
)
SELECT pri_customerid, pri_assy, ab_rows, distinct_material_cost, min_material_cost, max_material_cost FROM (
    SELECT pri_customerid, pri_assy, count(*) AS ab_rows, count(DISTINCT r6u) AS distinct_material_cost,
        CAST(min(v18) AS DOUBLE) / 1e18 AS min_material_cost, CAST(max(v18) AS DOUBLE) / 1e18 AS max_material_cost
    FROM cands GROUP BY pri_customerid, pri_assy
    HAVING count(*) > 1 OR count(DISTINCT r6u) > 1
)
ORDER BY ab_rows DESC, pri_customerid NULLS FIRST, pri_assy NULLS FIRST
LIMIT 50
