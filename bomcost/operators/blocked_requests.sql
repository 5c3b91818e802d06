-- Blocked request samples on the costing database with the blocker's session at that sample.
WITH r AS (SELECT DISTINCT * FROM requests), s AS (SELECT DISTINCT * FROM sessions)
SELECT r.sample_ts, r.session_id AS blocked_session_id, r.blocking_session_id,
    s.login_name AS blocker_login, s.host_name AS blocker_host, s.program_name AS blocker_program,
    s.status AS blocker_status, s.open_transaction_count AS blocker_open_tran_count,
    s.last_command AS blocker_last_command
FROM r LEFT JOIN s ON s.sample_ts = r.sample_ts AND s.session_id = r.blocking_session_id
WHERE r.dbname = 'costing' AND r.blocking_session_id <> 0
