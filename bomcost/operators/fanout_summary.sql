-- Size of each downstream repricing join: qualifying pairs, distinct rows and item codes.
WITH p AS (
    SELECT o.odi_nbr, o.odi_customer, o.odi_price, s.pri_customerid, s.pri_customer, s.pri_convcost, s.pri_pricost
    FROM odi o JOIN pri_aspupdate1 s ON o.odi_customerid = s.pri_customerid
),
q AS (
    SELECT 'odi_4' AS step_name, odi_nbr, pri_customerid FROM p
    WHERE pri_customer = '4' AND odi_price <> pri_convcost
    UNION ALL
    SELECT 'odi_4_dash', odi_nbr, pri_customerid FROM p
    WHERE starts_with(pri_customer, '4-') AND odi_price <> pri_convcost
    UNION ALL
    SELECT 'odi_other', odi_nbr, pri_customerid FROM p
    WHERE odi_customer <> '4' AND NOT starts_with(odi_customer, '4-') AND odi_price <> pri_pricost
),
steps AS (SELECT * FROM (VALUES ('odi_4'), ('odi_4_dash'), ('odi_other')) t(step_name))
SELECT steps.step_name,
    CAST(count(q.odi_nbr) AS BIGINT) AS join_rows,
    CAST(count(DISTINCT q.odi_nbr) AS BIGINT) AS distinct_odi_rows,
    CAST(count(DISTINCT q.pri_customerid) AS BIGINT) AS distinct_customerid
FROM steps LEFT JOIN q USING (step_name)
GROUP BY steps.step_name
