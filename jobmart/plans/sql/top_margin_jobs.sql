-- Jobs in the best five percent of margins, ties at the cut included.
WITH jp AS ({{job_profit}}),
pr AS (SELECT job_id, location_name, time_year, time_month, margin,
              PERCENT_RANK() OVER (ORDER BY margin DESC NULLS LAST) AS margin_percent_rank
       FROM jp)
SELECT * FROM pr WHERE margin_percent_rank <= 0.05
