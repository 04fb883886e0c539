-- Silver as the dashboard reads it: null views are 0, and each row knows its predecessor.
-- uses: silver_days
SELECT *,
       lag(daily_views) OVER (PARTITION BY page_title ORDER BY date) AS prev_day_views,
       daily_views - prev_day_views AS abs_change,
       CASE WHEN daily_views >= 0 THEN abs_change * ln(1 + daily_views) END AS trend_score
FROM (SELECT date, page_title, coalesce(daily_views, 0) AS daily_views FROM silver_days)
