-- uses: recomputed_days
WITH newest AS (
    SELECT date, page_title, coalesce(daily_views, 0) AS daily_views,
           lag(daily_views) OVER (PARTITION BY page_title ORDER BY date) AS prev_day_views
    FROM recomputed_days
    QUALIFY date = max(date) OVER ()
)
SELECT row_number() OVER (ORDER BY round(trend_score, 6) DESC, page_title)::INT AS place, *
FROM (SELECT *, CASE WHEN daily_views >= 0 THEN (daily_views - prev_day_views) * ln(1 + daily_views) END AS trend_score
      FROM newest)
WHERE trend_score IS NOT NULL
QUALIFY place <= 20
