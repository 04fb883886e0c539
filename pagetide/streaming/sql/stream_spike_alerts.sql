-- uses: bronze_rows, silver_days
WITH running AS (
    SELECT hour_start::DATE AS date, b.page_title, daily_views AS prev_day_views, hour(hour_start)::INT AS hour,
           sum(positive_views) OVER (PARTITION BY hour_start::DATE, b.page_title ORDER BY hour_start)::BIGINT AS so_far
    FROM bronze_rows AS b JOIN silver_days AS s ON s.page_title = b.page_title AND s.date + 1 = hour_start::DATE
    WHERE is_english AND daily_views >= 500
)
SELECT date, page_title, prev_day_views, min(hour) AS alert_hour, arg_min(so_far, hour) AS views_at_alert,
       max(so_far) AS day_views
FROM running
WHERE so_far >= 3 * prev_day_views
GROUP BY ALL
