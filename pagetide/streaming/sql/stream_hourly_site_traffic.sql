-- uses: bronze_rows
SELECT hour_start, domain_code,
       count(*) FILTER (NOT is_late) AS on_time_rows, sum(if(is_late, 0, positive_views))::BIGINT AS on_time_views,
       count(*) FILTER (is_late) AS late_rows, sum(if(is_late, positive_views, 0))::BIGINT AS late_views
FROM (SELECT *, landed_utc > hour_start + INTERVAL 24 HOUR AS is_late FROM bronze_rows)
WHERE hour_start IS NOT NULL
GROUP BY ALL
