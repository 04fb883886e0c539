WITH attempts AS (
    SELECT timezone('UTC', started_at)::DATE AS date, outcome, string_split(error_text, chr(10))[1] AS first_line
    FROM upload_log
)
SELECT *
FROM (SELECT date, count(*) AS attempts,
             count(*) FILTER (outcome = 'ok') AS succeeded,
             count(*) FILTER (outcome = 'failed') AS failed,
             count(*) - succeeded - failed AS cut_off
      FROM attempts
      GROUP BY date)
LEFT JOIN (SELECT date, first_line AS top_error, count(*) AS top_error_attempts
           FROM attempts
           WHERE outcome = 'failed' AND first_line IS NOT NULL
           GROUP BY date, first_line
           QUALIFY row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, first_line) = 1) USING (date)
