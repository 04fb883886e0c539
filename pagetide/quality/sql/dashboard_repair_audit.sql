SELECT day AS date, count(*) AS row_count,
       count(*) FILTER (NOT is_kept) AS dropped_rows,
       count(*) FILTER (page_title IS NULL) AS untitled_rows,
       count(*) FILTER (is_kept AND isfinite(views) IS NOT TRUE) AS zeroed_rows,
       count(*) FILTER (is_kept AND isfinite(previous) IS NOT TRUE) AS unscored_rows,
       count(*) FILTER (is_kept AND copy_number > 1) AS repeated_rows
FROM (SELECT *, day IS NOT NULL AND page_title IS NOT NULL AS is_kept,
             row_number() OVER (PARTITION BY day, page_title) AS copy_number
      FROM (SELECT page_title,
                   CASE WHEN regexp_matches(date, '^\d{4}-\d\d-\d\d') THEN try_cast(left(date, 10) AS DATE) END AS day,
                   CASE WHEN NOT contains(daily_views, '_') THEN try_cast(daily_views AS DOUBLE) END AS views,
                   CASE WHEN NOT contains(prev_day_views, '_') THEN try_cast(prev_day_views AS DOUBLE) END AS previous
            FROM dashboard_feed))
GROUP BY day
