-- Y2 re-cost of the lines of keys changed in either direction since the previous snapshot.
WITH recosted AS (
WITH l AS (
    SELECT
        pri_nbr, pri_customerid, pri_assy, pri_customer, pri_date, pri_length, pri_um,
        pri_costflag AS flag0,
        CAST(pri_tbprice * 1000000 AS HUGEINT) AS pu,
        CAST(pri_perqty * 1000000 AS HUGEINT) AS qu,
        CAST(pri_cost * 1000000 AS HUGEINT) AS cu0,
        CAST(pri_clcost * 1000000 AS HUGEINT) AS tu0,
        coalesce(pri_newcostchk = 'Y2', false) AS y2,
        coalesce(pri_part IS NOT NULL AND pri_firstname IS NOT NULL
                 AND NOT starts_with(pri_part, '不良率') AND NOT starts_with(pri_part, '佣金')
                 AND NOT ends_with(pri_part, '才') AND NOT starts_with(pri_firstname, '其'), false) AS ordinary,
        coalesce(starts_with(pri_part, '不良率'), false) AS defect_rate,
        coalesce(ends_with(pri_part, '才'), false) AS volume,
        coalesce(pri_part IS NOT NULL AND NOT ends_with(pri_part, '才')
                 AND NOT starts_with(pri_part, '包') AND NOT starts_with(pri_part, '裝')
                 AND NOT starts_with(pri_part, '運') AND NOT starts_with(pri_part, '不')
                 AND NOT starts_with(pri_part, '調'), false) AS in_base,
        (pri_customerid IS NOT NULL AND pri_assy IS NOT NULL AND pri_customer IS NOT NULL
         AND pri_date IS NOT NULL AND pri_length IS NOT NULL) AS k5_ok,
        coalesce(pri_um = 'Feet', false) AS feet
    FROM pri
),
s1 AS (
    SELECT *,
        sign(pu * qu) * ((2 * abs(pu * qu) + 1000000) // 2000000) AS r1
    FROM l
),
s1b AS (
    SELECT *,
        coalesce(y2 AND ordinary AND cu0 <> r1, false) AS m1,
        CASE WHEN coalesce(y2 AND ordinary AND cu0 <> r1, false) THEN r1 ELSE cu0 END AS cu1,
        CASE WHEN coalesce(y2 AND ordinary AND cu0 <> r1, false) THEN 'Y' ELSE flag0 END AS flag1
    FROM s1
),
base AS (
    SELECT pri_customerid, pri_assy, pri_customer, pri_date, pri_length,
           sum(cu1) FILTER (WHERE in_base) AS b
    FROM s1b
    WHERE y2 AND k5_ok
    GROUP BY ALL
),
s2 AS (
    SELECT s.*, base.b,
        CASE WHEN s.y2 AND s.defect_rate AND s.k5_ok
             THEN sign(base.b * s.pu * s.qu) * ((2 * abs(base.b * s.pu * s.qu) + 1000000000000) // 2000000000000)
        END AS r2
    FROM s1b s
    LEFT JOIN base USING (pri_customerid, pri_assy, pri_customer, pri_date, pri_length)
),
s2b AS (
    SELECT *,
        coalesce(cu1 <> r2, false) AS m2,
        CASE WHEN coalesce(cu1 <> r2, false) THEN r2 ELSE cu1 END AS cu2,
        CASE WHEN coalesce(cu1 <> r2, false) THEN 'Y' ELSE flag1 END AS flag2
    FROM s2
),
s3 AS (
    SELECT *,
        CASE WHEN y2 AND volume
             THEN sign(pu) * sign(qu) * ((2 * abs(pu * 1000000) + abs(qu)) // (2 * abs(qu)))
        END AS r3
    FROM s2b
),
s3b AS (
    SELECT *,
        coalesce(cu2 <> r3, false) AS m3,
        CASE WHEN coalesce(cu2 <> r3, false) THEN r3 ELSE cu2 END AS cu3
    FROM s3
),
total AS (
    SELECT pri_customerid, pri_assy, pri_customer, pri_date, pri_length, sum(cu3) AS t
    FROM s3b
    WHERE k5_ok
    GROUP BY ALL
),
s4 AS (
    SELECT s.*,
        CASE WHEN s.y2 AND s.k5_ok THEN
            CASE WHEN s.feet
                 THEN sign(total.t) * ((2 * abs(total.t * 100000) + 328084) // 656168)
                 ELSE total.t END
        END AS r4
    FROM s3b s
    LEFT JOIN total USING (pri_customerid, pri_assy, pri_customer, pri_date, pri_length)
)
SELECT
    pri_nbr,
    CAST(CAST(cu3 AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(18, 6)) AS pri_cost,
    CAST(CAST(CASE WHEN coalesce(tu0 <> r4, false) THEN r4 ELSE tu0 END AS DECIMAL(38, 0))
         * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(18, 6)) AS pri_clcost,
    CASE WHEN coalesce(tu0 <> r4, false) THEN 'N' ELSE flag2 END AS pri_costflag,
    (m1 OR m2 OR m3 OR coalesce(tu0 <> r4, false)) AS changed
FROM s4
),
d AS (
    (SELECT pri_nbr, pri_customerid, pri_assy, pri_customer, pri_date, pri_length, pri_part, pri_firstname, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_costflag, pri_newdate, pri_confirmdate, pri_verifydate FROM pri EXCEPT SELECT pri_nbr, pri_customerid, pri_assy, pri_customer, pri_date, pri_length, pri_part, pri_firstname, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_costflag, pri_newdate, pri_confirmdate, pri_verifydate FROM pri_prev)
    UNION ALL
    (SELECT pri_nbr, pri_customerid, pri_assy, pri_customer, pri_date, pri_length, pri_part, pri_firstname, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_costflag, pri_newdate, pri_confirmdate, pri_verifydate FROM pri_prev EXCEPT SELECT pri_nbr, pri_customerid, pri_assy, pri_customer, pri_date, pri_length, pri_part, pri_firstname, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost, pri_clcost, pri_costflag, pri_newdate, pri_confirmdate, pri_verifydate FROM pri)
),
k AS (SELECT DISTINCT pri_customerid, pri_assy FROM d WHERE pri_customerid IS NOT NULL AND pri_assy IS NOT NULL)
SELECT r.* FROM recosted r JOIN pri p USING (pri_nbr) JOIN k ON k.pri_customerid = p.pri_customerid AND k.pri_assy = p.pri_assy
