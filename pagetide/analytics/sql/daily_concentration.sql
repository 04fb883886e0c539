-- uses: active_days
WITH ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(daily_views) OVER ranking AS so_far,
           count(*) OVER (PARTITION BY date) AS articles,
           sum(daily_views) OVER (PARTITION BY date)::BIGINT AS total_views
    FROM active_days
    WINDOW ranking AS (PARTITION BY date ORDER BY daily_views DESC, page_title)
)
SELECT date, articles, total_views,
       sum(so_far - place * daily_views) / articles / total_views AS gini,
       sum(daily_views) FILTER (place <= 20) / total_views AS top_twenty_share,
       sum(daily_views) FILTER (place <= ceil(articles / 100)) / total_views AS top_percent_share,
       min(place) FILTER (2 * so_far >= total_views) AS articles_for_half
FROM ranked
GROUP BY date, articles, total_views
