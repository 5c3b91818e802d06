-- Keys with lines created, confirmed or verified on 2026-06-30 (top 100).
SELECT pri_customerid, pri_assy, count(*) AS pri_rows,
    min(pri_newdate) AS min_newdate, max(pri_newdate) AS max_newdate,
    min(pri_confirmdate) AS min_confirmdate, max(pri_confirmdate) AS max_confirmdate,
    min(pri_verifydate) AS min_verifydate, max(pri_verifydate) AS max_verifydate,
    count(DISTINCT pri_part) AS part_count
FROM pri
WHERE CAST(pri_newdate AS DATE) = DATE '2026-06-30'
   OR CAST(pri_confirmdate AS DATE) = DATE '2026-06-30'
   OR CAST(pri_verifydate AS DATE) = DATE '2026-06-30'
GROUP BY pri_customerid, pri_assy
ORDER BY pri_rows DESC, pri_customerid NULLS FIRST, pri_assy NULLS FIRST
LIMIT 100
