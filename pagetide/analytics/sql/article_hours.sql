-- The views of each English article per hour.
-- uses: bronze_rows
SELECT hour_start, page_title, sum(positive_views)::BIGINT AS hour_views
FROM bronze_rows
WHERE is_article AND hour_start IS NOT NULL
GROUP BY ALL
