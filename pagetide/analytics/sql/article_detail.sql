-- uses: dashboard_from_date_parts
SELECT * EXCLUDE (by_age), [coalesce(by_age[age], 0) FOR age IN [6, 5, 4, 3, 2, 1, 0]] AS last_week_views
FROM (SELECT page_title, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS active_days,
             sum(daily_views)::BIGINT AS total_views, median(daily_views) AS median_views,
             first(date ORDER BY daily_views DESC, date) AS peak_date, max(daily_views) AS peak_views,
             min(rank_volume) AS best_rank, map_from_entries(list((days_ago, daily_views))) AS by_age
      FROM (SELECT *, max(date) OVER () - date AS days_ago FROM dashboard_from_date_parts)
      GROUP BY page_title)
