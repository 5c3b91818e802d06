-- Alert rows: price tables whose sync count is not zero.
WITH a AS (
    SELECT DISTINCT pri_customerid, pri_assy, round(pri_clcost, 6) AS p
    FROM pri WHERE pri_newcostchk = 'Y2'
),
on_asp AS (
    SELECT count(*) FILTER (WHERE t.asp_id IS NULL OR round(t.asp_purprice, 6) IS DISTINCT FROM a.p) AS n
    FROM a LEFT JOIN asp t ON t.asp_id = a.pri_customerid AND t.asp_vendormaterialno = a.pri_assy
),
on_aspnum AS (
    SELECT count(*) FILTER (WHERE t.aspnum_id IS NULL OR round(t.aspnum_price, 6) IS DISTINCT FROM a.p) AS n
    FROM a LEFT JOIN aspnum t ON t.aspnum_id = a.pri_customerid AND t.aspnum_num = a.pri_assy
)
SELECT * FROM (
SELECT 'asp' AS target_table, CAST(n AS BIGINT) AS not_synced_rows FROM on_asp
UNION ALL
SELECT 'aspnum', CAST(n AS BIGINT) FROM on_aspnum
) WHERE not_synced_rows > 0
