-- uses: report_days
WITH periods AS (
    SELECT 'day' AS grain, date AS period_start, * FROM report_days
    UNION ALL SELECT 'week', date_trunc('week', date)::DATE, * FROM report_days
    UNION ALL SELECT 'month', date_trunc('month', date)::DATE, * FROM report_days
    UNION ALL SELECT 'all', min(date) OVER (), * FROM report_days
), summed AS (
    SELECT *, sum(daily_views) OVER (PARTITION BY grain, period_start, date)::BIGINT AS date_views,
           sum(daily_views) OVER (PARTITION BY grain, period_start, page_title)::BIGINT AS title_views
    FROM periods
)
SELECT grain, period_start, sum(daily_views)::BIGINT AS total_views, count(DISTINCT page_title) AS unique_articles,
       first(date ORDER BY date_views DESC, date) AS peak_date, max(date_views) AS peak_views,
       first(page_title ORDER BY title_views DESC, page_title) AS top_title, max(title_views) AS top_views
FROM summed
GROUP BY grain, period_start
