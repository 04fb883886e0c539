-- uses: bronze_rows
SELECT date, count(*) AS raw_rows,
       count(*) FILTER (is_english) AS english_rows,
       count(*) FILTER (is_article) AS clean_rows,
       count(*) FILTER (is_article AND views IS NULL) AS null_view_rows,
       count(DISTINCT page_title) FILTER (is_article) AS silver_rows,
       coalesce(sum(views) FILTER (is_article), 0)::BIGINT AS clean_views
FROM bronze_rows
GROUP BY date
