-- uses: silver_late_rows_upsert
SELECT * EXCLUDE (first_changed),
       row_number() OVER (PARTITION BY date ORDER BY daily_views DESC NULLS LAST, page_title)::INT AS rank_volume,
       row_number() OVER (PARTITION BY date ORDER BY view_delta_pct DESC, page_title)::INT AS rank_trending
FROM (SELECT try(make_date(year, month, day)) AS date, page_title, daily_views,
             lag(daily_views) OVER (PARTITION BY year, month, page_title ORDER BY day) AS prev_day_views,
             CASE WHEN prev_day_views >= 500 AND daily_views > 0
                  THEN (daily_views - prev_day_views) / prev_day_views * 100 ELSE 0 END AS view_delta_pct,
             min(day) FILTER (change <> 'kept') OVER (PARTITION BY year, month) AS first_changed
      FROM silver_late_rows_upsert
      WHERE date IS NOT NULL)
WHERE day(date) >= first_changed
QUALIFY rank_volume <= 500 OR rank_trending <= 500
