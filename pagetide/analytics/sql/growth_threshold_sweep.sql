-- uses: silver_days
WITH lagged AS (
    SELECT date, page_title, daily_views,
           lag(daily_views) OVER (PARTITION BY year, month, page_title ORDER BY date) AS previous
    FROM silver_days
), ranked AS (
    SELECT *, previous >= min_previous_views AND daily_views > 0 AS is_eligible,
           CASE WHEN is_eligible THEN (daily_views - previous) / previous * 100 ELSE 0 END AS growth,
           row_number() OVER (PARTITION BY date, min_previous_views ORDER BY growth DESC, page_title) AS place
    FROM (SELECT *, unnest([1, 50, 100, 500, 1000, 5000]) AS min_previous_views FROM lagged)
)
SELECT date, min_previous_views, count(*) FILTER (is_eligible) AS eligible_titles,
       arg_min(page_title, place) AS top_title, max(growth) AS top_growth_pct,
       sum(daily_views) FILTER (place <= 20)::BIGINT AS list_views
FROM ranked
GROUP BY date, min_previous_views
