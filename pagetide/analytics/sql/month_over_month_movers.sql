-- uses: filled_days
WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month_start, page_title, sum(daily_views) / count(*) AS avg_views
    FROM filled_days
    GROUP BY ALL
), changes AS (
    SELECT later.*, earlier.avg_views AS prev_avg_views, later.avg_views - earlier.avg_views AS change
    FROM months AS later
    JOIN months AS earlier
        ON earlier.page_title = later.page_title AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
)
SELECT month_start, CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS direction,
       row_number() OVER (PARTITION BY month_start, change > 0 ORDER BY round(abs(change), 6) DESC, page_title)::INT
           AS place,
       page_title, avg_views, prev_avg_views, change
FROM changes
WHERE change <> 0
QUALIFY place <= 50
