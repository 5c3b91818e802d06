-- Request samples on the costing database with session identity and the running statement.
WITH r AS (SELECT DISTINCT * FROM requests), s AS (SELECT DISTINCT * FROM sessions)
SELECT r.sample_ts, r.session_id, s.login_name, s.host_name, s.program_name, r.status, r.command, r.wait_type,
    CAST(r.wait_time // 1000 AS BIGINT) AS wait_sec, r.blocking_session_id,
    CAST(r.cpu_time // 1000 AS BIGINT) AS cpu_sec, CAST(r.total_elapsed_time // 1000 AS BIGINT) AS elapsed_sec,
    r.reads, r.writes, r.logical_reads, r.dbname,
    CASE WHEN r.statement_end_offset = -1
         THEN substring(r.batch_text, r.statement_start_offset // 2 + 1)
         ELSE substring(r.batch_text, r.statement_start_offset // 2 + 1,
                        greatest((r.statement_end_offset - r.statement_start_offset) // 2 + 1, 0))
    END AS running_statement,
    r.batch_text AS full_batch_text
FROM r JOIN s ON r.sample_ts = s.sample_ts AND r.session_id = s.session_id
WHERE r.dbname = 'costing'
