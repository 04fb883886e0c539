-- uses: article_hours
WITH busy AS (
    SELECT *, coalesce(hour_start > lag(hour_start) OVER in_order + INTERVAL 6 HOUR, true) AS opens_burst
    FROM article_hours
    WHERE hour_views >= 500
    WINDOW in_order AS (PARTITION BY page_title ORDER BY hour_start)
)
SELECT page_title, first_hour, max(hour_start) AS last_hour, count(*)::INT AS busy_hours,
       sum(hour_views)::BIGINT AS burst_views, max(hour_views) AS peak_views
FROM (SELECT *, max(if(opens_burst, hour_start, NULL)) OVER (PARTITION BY page_title ORDER BY hour_start) AS first_hour
      FROM busy)
GROUP BY ALL
