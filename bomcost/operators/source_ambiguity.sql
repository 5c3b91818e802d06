-- Item codes with several price-source rows or prices (top 100).
SELECT * FROM (
    SELECT pri_customerid,
        count(*) AS view_rows,
        count(DISTINCT pri_assy) AS assy_count,
        count(DISTINCT pri_convcost) AS distinct_convcost,
        count(DISTINCT pri_pricost) AS distinct_pricost,
        min(pri_convcost) AS min_convcost, max(pri_convcost) AS max_convcost,
        min(pri_pricost) AS min_pricost, max(pri_pricost) AS max_pricost
    FROM pri_aspupdate1 GROUP BY pri_customerid
) WHERE view_rows > 1 OR distinct_convcost > 1 OR distinct_pricost > 1
ORDER BY view_rows DESC, distinct_convcost DESC, distinct_pricost DESC, pri_customerid NULLS FIRST
LIMIT 100
