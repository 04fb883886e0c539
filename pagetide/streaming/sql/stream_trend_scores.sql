-- uses: gold_trend_score
SELECT page_title, date, daily_views, lag(date) OVER (PARTITION BY page_title ORDER BY date) AS prev_date,
       prev_day_views, abs_change, trend_score, count(*) OVER (PARTITION BY page_title)::INT AS days_seen
FROM gold_trend_score
QUALIFY date = max(date) OVER (PARTITION BY page_title)
