-- The usable rows of the all-text dashboard export, typed.
SELECT row_id, day AS date, page_title,
       coalesce(CASE WHEN isfinite(views) THEN views END, 0) AS daily_views,
       CASE WHEN isfinite(previous) THEN previous END AS prev_day_views
FROM (SELECT row_id, page_title,
             CASE WHEN regexp_matches(date, '^\d{4}-\d\d-\d\d') THEN try_cast(left(date, 10) AS DATE) END AS day,
             CASE WHEN NOT contains(daily_views, '_') THEN try_cast(daily_views AS DOUBLE) END AS views,
             CASE WHEN NOT contains(prev_day_views, '_') THEN try_cast(prev_day_views AS DOUBLE) END AS previous
      FROM dashboard_feed)
WHERE day IS NOT NULL AND page_title IS NOT NULL
