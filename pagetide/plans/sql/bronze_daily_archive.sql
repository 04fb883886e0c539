-- uses: bronze_rows
WITH lines AS (
    SELECT DISTINCT line_id, file_path, domain_code, page_title, count_views, response_size, hour_start, views
    FROM bronze_rows
    WHERE hour_start IS NOT NULL AND domain_code IS NOT NULL AND page_title IS NOT NULL AND views IS NOT NULL
), per_hour AS (
    SELECT hour_start, domain_code, page_title, sum(views)::BIGINT AS views, count(*) AS line_count FROM lines GROUP BY ALL
)
SELECT hour_start::DATE AS date, domain_code, page_title,
       list(hour(hour_start)::INT ORDER BY hour_start) AS hours, list(views ORDER BY hour_start) AS hour_views,
       sum(views)::BIGINT AS daily_views, sum(line_count)::BIGINT AS line_count
FROM per_hour
GROUP BY ALL
