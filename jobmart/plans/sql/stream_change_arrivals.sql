-- Changes first received per UTC day, and those received after a higher change id.
WITH a AS (SELECT change_id, MIN(received_at) AS received_at FROM job_changes GROUP BY change_id)
SELECT CAST(a.received_at AS DATE) AS arrival_date, CAST(COUNT(*) AS BIGINT) AS changes,
       CAST(COUNT(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM a b WHERE b.received_at < a.received_at AND b.change_id > a.change_id)) AS BIGINT)
         AS late_changes
FROM a GROUP BY 1
