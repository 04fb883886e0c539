-- uses: bronze_rows
SELECT date, page_title, count(*) AS line_count, sum(views)::BIGINT AS daily_views
FROM (SELECT DISTINCT * EXCLUDE (landed_at, landed_utc) FROM bronze_rows)
WHERE is_article AND date IS NOT NULL
GROUP BY ALL
