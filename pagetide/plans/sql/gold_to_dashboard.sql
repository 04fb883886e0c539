-- uses: gold_growth_month
SELECT row_number() OVER (ORDER BY date DESC, views DESC, page_title) AS place,
       date, page_title, views AS daily_views, prev_day_views, view_delta_pct,
       views - prev_day_views AS abs_change,
       CASE WHEN views >= 0 THEN (views - prev_day_views) * ln(1 + views) + 0.0 END AS trend_score,
       rank_volume, rank_trending
FROM (SELECT *, coalesce(daily_views, 0) AS views FROM gold_growth_month)
