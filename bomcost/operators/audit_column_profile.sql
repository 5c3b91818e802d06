-- Nulls and range of the audit-like columns (names with date, time, create, modify, update or user)
-- of the BOM and price tables; timestamps as text without trailing zero fractions.
SELECT 'pri' AS table_name, 'pri_date' AS column_name, 'string' AS data_type, count(*) AS rows_count, count(*) FILTER (WHERE pri_date IS NULL) AS null_rows, min(pri_date) AS min_value, max(pri_date) AS max_value FROM pri
UNION ALL
SELECT 'pri', 'pri_newdate', 'timestamp_ntz', count(*), count(*) FILTER (WHERE pri_newdate IS NULL), CASE WHEN min(pri_newdate) IS NULL THEN NULL WHEN epoch_us(min(pri_newdate)) % 1000000 = 0 THEN strftime(min(pri_newdate), '%Y-%m-%d %H:%M:%S') ELSE strftime(min(pri_newdate), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(min(pri_newdate)) % 1000000 AS VARCHAR), 6, '0'), '0') END, CASE WHEN max(pri_newdate) IS NULL THEN NULL WHEN epoch_us(max(pri_newdate)) % 1000000 = 0 THEN strftime(max(pri_newdate), '%Y-%m-%d %H:%M:%S') ELSE strftime(max(pri_newdate), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(max(pri_newdate)) % 1000000 AS VARCHAR), 6, '0'), '0') END FROM pri
UNION ALL
SELECT 'pri', 'pri_confirmdate', 'timestamp_ntz', count(*), count(*) FILTER (WHERE pri_confirmdate IS NULL), CASE WHEN min(pri_confirmdate) IS NULL THEN NULL WHEN epoch_us(min(pri_confirmdate)) % 1000000 = 0 THEN strftime(min(pri_confirmdate), '%Y-%m-%d %H:%M:%S') ELSE strftime(min(pri_confirmdate), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(min(pri_confirmdate)) % 1000000 AS VARCHAR), 6, '0'), '0') END, CASE WHEN max(pri_confirmdate) IS NULL THEN NULL WHEN epoch_us(max(pri_confirmdate)) % 1000000 = 0 THEN strftime(max(pri_confirmdate), '%Y-%m-%d %H:%M:%S') ELSE strftime(max(pri_confirmdate), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(max(pri_confirmdate)) % 1000000 AS VARCHAR), 6, '0'), '0') END FROM pri
UNION ALL
SELECT 'pri', 'pri_verifydate', 'timestamp_ntz', count(*), count(*) FILTER (WHERE pri_verifydate IS NULL), CASE WHEN min(pri_verifydate) IS NULL THEN NULL WHEN epoch_us(min(pri_verifydate)) % 1000000 = 0 THEN strftime(min(pri_verifydate), '%Y-%m-%d %H:%M:%S') ELSE strftime(min(pri_verifydate), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(min(pri_verifydate)) % 1000000 AS VARCHAR), 6, '0'), '0') END, CASE WHEN max(pri_verifydate) IS NULL THEN NULL WHEN epoch_us(max(pri_verifydate)) % 1000000 = 0 THEN strftime(max(pri_verifydate), '%Y-%m-%d %H:%M:%S') ELSE strftime(max(pri_verifydate), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(max(pri_verifydate)) % 1000000 AS VARCHAR), 6, '0'), '0') END FROM pri
UNION ALL
SELECT 'pri_prev' AS table_name, 'pri_date' AS column_name, 'string' AS data_type, count(*) AS rows_count, count(*) FILTER (WHERE pri_date IS NULL) AS null_rows, min(pri_date) AS min_value, max(pri_date) AS max_value FROM pri_prev
UNION ALL
SELECT 'pri_prev', 'pri_newdate', 'timestamp_ntz', count(*), count(*) FILTER (WHERE pri_newdate IS NULL), CASE WHEN min(pri_newdate) IS NULL THEN NULL WHEN epoch_us(min(pri_newdate)) % 1000000 = 0 THEN strftime(min(pri_newdate), '%Y-%m-%d %H:%M:%S') ELSE strftime(min(pri_newdate), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(min(pri_newdate)) % 1000000 AS VARCHAR), 6, '0'), '0') END, CASE WHEN max(pri_newdate) IS NULL THEN NULL WHEN epoch_us(max(pri_newdate)) % 1000000 = 0 THEN strftime(max(pri_newdate), '%Y-%m-%d %H:%M:%S') ELSE strftime(max(pri_newdate), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(max(pri_newdate)) % 1000000 AS VARCHAR), 6, '0'), '0') END FROM pri_prev
UNION ALL
SELECT 'pri_prev', 'pri_confirmdate', 'timestamp_ntz', count(*), count(*) FILTER (WHERE pri_confirmdate IS NULL), CASE WHEN min(pri_confirmdate) IS NULL THEN NULL WHEN epoch_us(min(pri_confirmdate)) % 1000000 = 0 THEN strftime(min(pri_confirmdate), '%Y-%m-%d %H:%M:%S') ELSE strftime(min(pri_confirmdate), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(min(pri_confirmdate)) % 1000000 AS VARCHAR), 6, '0'), '0') END, CASE WHEN max(pri_confirmdate) IS NULL THEN NULL WHEN epoch_us(max(pri_confirmdate)) % 1000000 = 0 THEN strftime(max(pri_confirmdate), '%Y-%m-%d %H:%M:%S') ELSE strftime(max(pri_confirmdate), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(max(pri_confirmdate)) % 1000000 AS VARCHAR), 6, '0'), '0') END FROM pri_prev
UNION ALL
SELECT 'pri_prev', 'pri_verifydate', 'timestamp_ntz', count(*), count(*) FILTER (WHERE pri_verifydate IS NULL), CASE WHEN min(pri_verifydate) IS NULL THEN NULL WHEN epoch_us(min(pri_verifydate)) % 1000000 = 0 THEN strftime(min(pri_verifydate), '%Y-%m-%d %H:%M:%S') ELSE strftime(min(pri_verifydate), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(min(pri_verifydate)) % 1000000 AS VARCHAR), 6, '0'), '0') END, CASE WHEN max(pri_verifydate) IS NULL THEN NULL WHEN epoch_us(max(pri_verifydate)) % 1000000 = 0 THEN strftime(max(pri_verifydate), '%Y-%m-%d %H:%M:%S') ELSE strftime(max(pri_verifydate), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(max(pri_verifydate)) % 1000000 AS VARCHAR), 6, '0'), '0') END FROM pri_prev
UNION ALL
SELECT 'asp', 'asp_user', 'string', count(*), count(*) FILTER (WHERE asp_user IS NULL), min(asp_user), max(asp_user) FROM asp
