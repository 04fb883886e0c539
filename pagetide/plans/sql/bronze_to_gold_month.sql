-- uses: recomputed_days
SELECT *,
       row_number() OVER (PARTITION BY date ORDER BY daily_views DESC NULLS LAST, page_title)::INT AS rank_volume,
       row_number() OVER (PARTITION BY date ORDER BY view_delta_pct DESC, page_title)::INT AS rank_trending
FROM (SELECT date, page_title, daily_views,
             lag(daily_views) OVER (PARTITION BY page_title ORDER BY date) AS prev_day_views,
             CASE WHEN prev_day_views >= 500 AND daily_views > 0
                  THEN (daily_views - prev_day_views) / prev_day_views * 100 ELSE 0 END AS view_delta_pct
      FROM recomputed_days
      WHERE year = 2026 AND month = 3)
QUALIFY rank_volume <= 500 OR rank_trending <= 500
