-- Every title on every loaded date, with 0 views where it has no row.
-- uses: active_days
SELECT date, page_title, coalesce(daily_views, 0) AS daily_views
FROM (SELECT page_title, unnest((SELECT list(DISTINCT date) FROM active_days)) AS date
      FROM (SELECT DISTINCT page_title FROM active_days))
LEFT JOIN active_days USING (date, page_title)
