-- One log row per failing change and rule, numbered by change id then rule.
WITH f AS (SELECT change_id, unnest(errors) AS note FROM ({{staged_job_check}}) WHERE len(errors) > 0)
SELECT ROW_NUMBER() OVER (ORDER BY change_id, note) AS log_id, change_id,
       CAST(NULL AS BIGINT) AS job_id, note
FROM f
