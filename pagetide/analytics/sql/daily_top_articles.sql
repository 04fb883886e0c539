-- uses: silver_days
SELECT date,
       row_number() OVER (PARTITION BY date ORDER BY daily_views DESC NULLS LAST, page_title)::INT AS rank_volume,
       page_title, daily_views,
       CASE WHEN sum(daily_views) OVER whole_day > 0 THEN daily_views / sum(daily_views) OVER whole_day END AS day_share
FROM silver_days
WINDOW whole_day AS (PARTITION BY date)
QUALIFY rank_volume <= 20
