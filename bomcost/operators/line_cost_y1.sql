-- Plain line cost of ordinary Y1 lines over pri as given.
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
s AS (SELECT *, coalesce(y1 AND ordinary AND cu0 <> r1, false) AS changed FROM l)
SELECT pri_nbr, CASE WHEN changed THEN CAST(CAST(r1 AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(18, 6)) ELSE pri_cost END AS pri_cost,
    CASE WHEN changed THEN 'Y' ELSE pri_costflag END AS pri_costflag, changed
FROM s
