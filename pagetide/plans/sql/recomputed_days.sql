-- Silver as it follows from all dated bronze rows.
-- uses: bronze_rows
SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day, page_title,
       sum(views)::BIGINT AS daily_views
FROM bronze_rows
WHERE is_article AND date IS NOT NULL
GROUP BY ALL
