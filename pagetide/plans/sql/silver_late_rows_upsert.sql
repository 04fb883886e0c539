-- uses: bronze_rows
WITH late AS (
    SELECT date, page_title, views
    FROM bronze_rows
    WHERE is_article
    GROUP BY line_id, file_path, domain_code, page_title, count_views, response_size, date, views
    HAVING min(landed_utc) > date + INTERVAL 30 HOUR
), terms AS (
    SELECT year, month, day, page_title, daily_views, false AS is_late FROM daily_totals
    UNION ALL
    SELECT year(date)::INT, month(date)::INT, day(date)::INT, page_title, views, true FROM late
)
SELECT year, month, day, page_title, sum(daily_views)::BIGINT AS daily_views,
       CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated' ELSE 'kept' END AS change
FROM terms
GROUP BY year, month, day, page_title
