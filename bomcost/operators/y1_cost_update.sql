-- Y1 cost update (line cost, defect cost, four-term roll-up) as plain SQL over pri.
-- Money is integer millionths (HUGEINT). The roll-up value
--   c1 + c2 + c3 + c4 = clsum + mat_cost / mat_qty + c3 + c4
-- is kept as an exact fraction N / D in units of 1e-18 and rounded once:
--   round6(N / D) = sign(N) * sign(D) * ((2 * |N| + |D|) // (2 * |D|)).
WITH l AS (
    SELECT
        pri_nbr, pri_customerid, pri_assy, pri_part, pri_costflag AS flag0,
        CAST(pri_tbprice * 1000000 AS HUGEINT) AS pu,
        CAST(pri_perqty * 1000000 AS HUGEINT) AS qu,
        CAST(pri_cost * 1000000 AS HUGEINT) AS cu0,
        CAST(pri_clcost * 1000000 AS HUGEINT) AS tu0,
        coalesce(pri_newcostchk = 'Y1', false) AS y1,
        (pri_customerid IS NOT NULL AND pri_assy IS NOT NULL) AS k2_ok,
        coalesce(pri_um = 'Feet', false) AS feet,
        coalesce(pri_part IS NOT NULL AND pri_firstname IS NOT NULL
                 AND NOT starts_with(pri_part, '不良率') AND NOT starts_with(pri_part, '佣金')
                 AND NOT ends_with(pri_part, '才') AND NOT starts_with(pri_firstname, '其'), false) AS ordinary,
        coalesce(starts_with(pri_part, '不良率'), false) AS defect_rate,
        coalesce(starts_with(pri_part, '不良'), false) AS defect,
        coalesce(pri_part IS NOT NULL AND NOT starts_with(pri_part, '不良率'), false) AS not_defect_rate,
        coalesce(pri_part IS NOT NULL AND NOT starts_with(pri_part, '不良'), false) AS not_defect,
        coalesce(pri_part IS NOT NULL AND substr(pri_part, 1, 2) NOT IN ('不良', '加工', '編織'), false) AS material,
        coalesce(starts_with(pri_part, '加工'), false) AS processing,
        coalesce(starts_with(pri_part, '編織'), false) AS braiding
    FROM pri
),
s1 AS (
    SELECT *,
        sign(pu * qu) * ((2 * abs(pu * qu) + 1000000) // 2000000) AS r1
    FROM l
),
s1b AS (
    SELECT *,
        coalesce(y1 AND ordinary AND cu0 <> r1, false) AS m1,
        CASE WHEN coalesce(y1 AND ordinary AND cu0 <> r1, false) THEN r1 ELSE cu0 END AS cu1,
        CASE WHEN coalesce(y1 AND ordinary AND cu0 <> r1, false) THEN 'Y' ELSE flag0 END AS flag1
    FROM s1
),
-- defect cost inputs: base of non defect-rate lines, candidates per distinct pair
dbase AS (
    SELECT pri_customerid, pri_assy, sum(cu1) FILTER (WHERE not_defect_rate) AS s
    FROM s1b WHERE y1 AND k2_ok GROUP BY ALL
),
dpairs AS (
    SELECT pri_customerid, pri_assy, pu, qu, count(*) AS m
    FROM s1b WHERE y1 AND k2_ok AND defect_rate GROUP BY ALL
),
dcand AS (
    SELECT p.pri_customerid, p.pri_assy,
        count(*) AS pairs,
        min(sign(p.m * b.s * p.pu * p.qu) * ((2 * abs(p.m * b.s * p.pu * p.qu) + 1000000000000) // 2000000000000)) AS cand
    FROM dpairs p JOIN dbase b USING (pri_customerid, pri_assy)
    GROUP BY ALL
),
-- roll-up terms over step-1 costs
terms AS (
    SELECT pri_customerid, pri_assy,
        count(*) FILTER (WHERE y1 AND not_defect) AS s_lines,
        sum(cu1) FILTER (WHERE y1 AND not_defect) AS s,
        count(*) FILTER (WHERE y1 AND material) AS mat_lines,
        sum(cu1) FILTER (WHERE y1 AND material) AS mat_cost,
        sum(qu) FILTER (WHERE y1 AND material) AS mat_qty,
        count(*) FILTER (WHERE y1 AND processing) AS proc_lines,
        sum(cu1) FILTER (WHERE y1 AND processing) AS c3,
        count(*) FILTER (WHERE y1 AND braiding) AS braid_lines,
        sum(cu1) FILTER (WHERE y1 AND braiding) AS c4,
        bool_or(feet) AS has_feet,
        bool_or(NOT feet) AS has_other
    FROM s1b WHERE k2_ok GROUP BY ALL
),
cpairs AS (
    SELECT pri_customerid, pri_assy, pu, qu, count(*) AS m
    FROM s1b WHERE y1 AND k2_ok AND defect GROUP BY ALL
),
c1 AS (
    SELECT t.pri_customerid, t.pri_assy,
        CASE WHEN t.s_lines > 0 THEN p.m * t.s * p.pu * p.qu END AS clsum18
    FROM terms t LEFT JOIN cpairs p USING (pri_customerid, pri_assy)
),
vals AS (
    SELECT t.pri_customerid, t.pri_assy, u.feet,
        CASE WHEN t.mat_lines > 0 AND t.proc_lines > 0 AND t.braid_lines > 0 THEN
            (c1.clsum18 + (t.c3 + t.c4) * 1000000000000) * t.mat_qty + t.mat_cost * 1000000000000000000
        END AS n,
        t.mat_qty * 1000000000000 AS d
    FROM terms t
    JOIN c1 USING (pri_customerid, pri_assy)
    JOIN (SELECT true AS feet UNION ALL SELECT false) u
      ON (u.feet AND t.has_feet) OR (NOT u.feet AND t.has_other)
),
rounded AS (
    SELECT pri_customerid, pri_assy,
        CASE WHEN feet
             THEN sign(n) * sign(d) * ((2 * abs(n * 100000) + abs(d * 328084)) // (2 * abs(d * 328084)))
             ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d)))
        END AS r
    FROM vals
),
rcand AS (
    SELECT pri_customerid, pri_assy, count(DISTINCT r) AS candidates, min(r) AS cand
    FROM rounded GROUP BY ALL
),
s2 AS (
    SELECT s.*,
        coalesce(s.y1 AND s.k2_ok AND s.defect_rate AND d.pairs = 1 AND s.cu1 <> d.cand, false) AS m2,
        coalesce(s.y1 AND s.k2_ok AND s.defect_rate AND d.pairs > 1, false) AS conflict2,
        d.cand AS dc
    FROM s1b s LEFT JOIN dcand d USING (pri_customerid, pri_assy)
),
s3 AS (
    SELECT s.*,
        coalesce(s.y1 AND s.k2_ok AND r.candidates = 1 AND s.tu0 <> r.cand, false) AS m3,
        coalesce(s.y1 AND s.k2_ok AND r.candidates > 1, false) AS conflict3,
        r.cand AS rc
    FROM s2 s LEFT JOIN rcand r USING (pri_customerid, pri_assy)
)
SELECT
    pri_nbr,
    CAST(CAST(CASE WHEN m2 THEN dc ELSE cu1 END AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(18, 6)) AS pri_cost,
    CAST(CAST(CASE WHEN m3 THEN rc ELSE tu0 END AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(18, 6)) AS pri_clcost,
    CASE WHEN m3 THEN 'N' WHEN m1 OR m2 THEN 'Y' ELSE flag0 END AS pri_costflag,
    (m1 OR m2 OR m3) AS changed,
    (conflict2 OR conflict3) AS conflict
FROM s3
