-- Staged changes with the lead claim decided by lowest otherwise-valid change id.
WITH s AS ({{staged_rule_check}}),
w AS (SELECT lead_id, MIN(change_id) AS winner FROM s
      WHERE len(other_errors) = 0 AND lead_ok GROUP BY lead_id),
t AS (SELECT s.*, w.winner,
             lead_ok AND (lead_has_job OR (w.winner IS NOT NULL AND w.winner < s.change_id)) AS taken
      FROM s LEFT JOIN w ON s.lead_id = w.lead_id)
SELECT t.*,
       list_sort(list_distinct(CASE WHEN taken THEN list_append(other_errors, 'lead_taken')
                                    ELSE other_errors END)) AS errors
FROM t
