-- uses: feed_rows
SELECT *,
       row_number() OVER (PARTITION BY date ORDER BY daily_views DESC, page_title, row_id)::INT AS rank_volume,
       row_number() OVER (PARTITION BY date
                          ORDER BY round(trend_score, 6) DESC NULLS LAST, daily_views DESC, page_title, row_id)::INT
           AS rank_trending
FROM (SELECT *,
             lag(daily_views) OVER (PARTITION BY page_title ORDER BY date, row_id) AS prev_day_views,
             daily_views - prev_day_views AS abs_change,
             CASE WHEN daily_views >= 0 THEN abs_change * ln(1 + daily_views) END AS trend_score
      FROM (SELECT * EXCLUDE (prev_day_views) FROM feed_rows))
