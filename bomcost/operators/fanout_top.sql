-- Per repricing rule, the 50 item codes with the most qualifying pairs.
WITH p AS (
    SELECT o.odi_nbr, o.odi_customer, o.odi_price, s.*
    FROM odi o JOIN pri_aspupdate1 s ON o.odi_customerid = s.pri_customerid
),
q AS (
    SELECT 'odi_4' AS step_name, odi_nbr, pri_customerid, pri_assy, pri_convcost AS price FROM p
    WHERE pri_customer = '4' AND odi_price <> pri_convcost
    UNION ALL
    SELECT 'odi_4_dash', odi_nbr, pri_customerid, pri_assy, pri_convcost FROM p
    WHERE starts_with(pri_customer, '4-') AND odi_price <> pri_convcost
    UNION ALL
    SELECT 'odi_other', odi_nbr, pri_customerid, pri_assy, pri_pricost FROM p
    WHERE odi_customer <> '4' AND NOT starts_with(odi_customer, '4-') AND odi_price <> pri_pricost
),
g AS (
    SELECT step_name, pri_customerid,
        CAST(count(*) AS BIGINT) AS join_rows,
        CAST(count(DISTINCT odi_nbr) AS BIGINT) AS odi_rows,
        CAST(count(DISTINCT pri_assy) AS BIGINT) AS pri_assy_count,
        CAST(count(DISTINCT price) AS BIGINT) AS distinct_price,
        min(price) AS min_price, max(price) AS max_price
    FROM q GROUP BY step_name, pri_customerid
),
r AS (SELECT *, row_number() OVER (PARTITION BY step_name ORDER BY join_rows DESC, pri_customerid) AS rn FROM g)
SELECT step_name, pri_customerid, join_rows, odi_rows, pri_assy_count, distinct_price, min_price, max_price
FROM r WHERE rn <= 50
