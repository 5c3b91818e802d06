-- Downstream rows each rule would reprice, with the single new price or a conflict.
WITH p AS (
    SELECT o.odi_nbr, o.odi_customer, o.odi_price, s.pri_customer, s.pri_convcost, s.pri_pricost
    FROM odi o JOIN pri_aspupdate1 s ON o.odi_customerid = s.pri_customerid
),
q AS (
    SELECT 'odi_4' AS rule, odi_nbr, pri_convcost AS price FROM p
    WHERE pri_customer = '4' AND odi_price <> pri_convcost
    UNION ALL
    SELECT 'odi_4_dash', odi_nbr, pri_convcost FROM p
    WHERE starts_with(pri_customer, '4-') AND odi_price <> pri_convcost
    UNION ALL
    SELECT 'odi_other', odi_nbr, pri_pricost FROM p
    WHERE odi_customer <> '4' AND NOT starts_with(odi_customer, '4-') AND odi_price <> pri_pricost
),
per AS (SELECT odi_nbr, rule, count(DISTINCT price) AS c, min(price) AS mn FROM q GROUP BY ALL),
nr AS (SELECT odi_nbr, count(*) AS n_rules FROM per GROUP BY ALL)
SELECT per.odi_nbr, per.rule, CAST(per.c AS BIGINT) AS candidate_prices,
    CASE WHEN per.c = 1 THEN per.mn END AS new_price,
    (per.c > 1 OR nr.n_rules > 1) AS conflict
FROM per JOIN nr USING (odi_nbr)
