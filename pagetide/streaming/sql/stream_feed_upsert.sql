-- uses: feed_rows
SELECT date, count(*) FILTER (is_current) AS articles, sum(daily_views) FILTER (is_current) AS total_views,
       count(*) FILTER (NOT is_current) AS superseded_rows,
       first(page_title ORDER BY daily_views DESC, page_title) FILTER (is_current) AS top_title,
       max(daily_views) FILTER (is_current) AS top_views
FROM (SELECT *, row_id = max(row_id) OVER (PARTITION BY date, page_title) AS is_current FROM feed_rows)
GROUP BY date
