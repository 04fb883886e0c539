-- Every silver row of March 2026 with its percent growth.
-- uses: silver_days
SELECT *,
       lag(daily_views) OVER (PARTITION BY page_title ORDER BY date) AS prev_day_views,
       CASE WHEN prev_day_views >= 500 AND daily_views > 0
            THEN (daily_views - prev_day_views) / prev_day_views * 100 ELSE 0 END AS view_delta_pct
FROM silver_days
WHERE year = 2026 AND month = 3
