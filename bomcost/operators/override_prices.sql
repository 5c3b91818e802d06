-- Master price table after operator overrides; keys given two prices are refused.
WITH per_key AS (
    SELECT asp_id AS k1, asp_vendormaterialno AS k2,
        count(DISTINCT round(new_price, 6)) + max(CASE WHEN new_price IS NULL THEN 1 ELSE 0 END) AS n,
        CAST(min(round(new_price, 6)) AS DECIMAL(18, 6)) AS v
    FROM price_overrides GROUP BY ALL
),
j AS (
    SELECT a.*, o.v AS p, coalesce(o.n = 1, false) AND round(a.asp_purprice, 6) IS DISTINCT FROM o.v AS changed
    FROM asp a LEFT JOIN per_key o ON o.k1 = a.asp_id AND o.k2 = a.asp_vendormaterialno
)
SELECT asp_id, asp_vendormaterialno,
    CASE WHEN changed THEN p ELSE asp_purprice END AS asp_purprice,
    CASE WHEN changed THEN CAST(p AS VARCHAR) ELSE asp_pricecal END AS asp_pricecal,
    CASE WHEN changed THEN '臺幣' ELSE asp_currency END AS asp_currency,
    CASE WHEN changed THEN 'S' ELSE asp_location END AS asp_location,
    CASE WHEN changed THEN '成本恢復' ELSE asp_user END AS asp_user,
    changed
FROM j
