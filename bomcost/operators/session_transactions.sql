-- Session samples touching the costing database, with any running request.
WITH r AS (SELECT DISTINCT * FROM requests), s AS (SELECT DISTINCT * FROM sessions)
SELECT s.sample_ts, s.session_id, s.login_name, s.host_name, s.program_name, s.status,
    s.open_transaction_count, s.last_command, r.command, r.wait_type, r.blocking_session_id,
    CAST(r.total_elapsed_time // 1000 AS BIGINT) AS elapsed_sec
FROM s LEFT JOIN r ON r.sample_ts = s.sample_ts AND r.session_id = s.session_id
WHERE s.dbname = 'costing' OR r.dbname = 'costing'
