-- Label each distinct request sample and mark head blockers.
WITH r AS (SELECT DISTINCT * FROM requests),
p AS (
    SELECT *, lag(cpu_time) OVER w AS prev_cpu, lag(logical_reads) OVER w AS prev_reads
    FROM r WINDOW w AS (PARTITION BY session_id ORDER BY sample_ts)
),
b AS (SELECT DISTINCT sample_ts, blocking_session_id AS session_id FROM r WHERE blocking_session_id <> 0)
SELECT p.sample_ts, p.session_id,
    CASE WHEN starts_with(p.wait_type, 'LCK_M_') AND p.blocking_session_id <> 0 THEN 'lock_wait'
         WHEN p.wait_type = 'WRITELOG' THEN 'log_write'
         WHEN starts_with(p.wait_type, 'PAGEIOLATCH_') THEN 'disk_read'
         WHEN p.wait_type IS NULL AND p.cpu_time > p.prev_cpu AND p.logical_reads > p.prev_reads THEN 'busy'
         ELSE 'other' END AS label,
    (b.session_id IS NOT NULL AND p.blocking_session_id = 0) AS head_blocker
FROM p LEFT JOIN b ON p.sample_ts = b.sample_ts AND p.session_id = b.session_id
