-- uses: active_days
WITH visits AS (
    SELECT *, ((week - cohort_week) // 7)::INT AS week_number
    FROM (SELECT *, date_trunc('week', date)::DATE AS week,
                 date_trunc('week', min(date) OVER (PARTITION BY page_title))::DATE AS cohort_week
          FROM active_days)
), weeks AS (
    SELECT cohort_week, count(DISTINCT page_title) AS cohort_titles,
           unnest(generate_series(0, ((SELECT max(week) FROM visits) - cohort_week) // 7))::INT AS week_number
    FROM visits
    GROUP BY cohort_week
)
SELECT cohort_week, week_number, cohort_titles, count(DISTINCT page_title) AS active_titles,
       coalesce(sum(daily_views), 0)::BIGINT AS total_views, active_titles / cohort_titles AS retention
FROM weeks LEFT JOIN visits USING (cohort_week, week_number)
GROUP BY cohort_week, week_number, cohort_titles
