-- uses: article_hours
WITH earlier AS (
    SELECT hour_start + INTERVAL 24 HOUR AS hour_start, page_title, hour_views AS earlier_views FROM article_hours
), scored AS (
    SELECT hour_start, page_title, hour_views, coalesce(earlier_views, 0) AS prev_views,
           (hour_views - prev_views) * ln(1 + hour_views) AS trend_score
    FROM article_hours LEFT JOIN earlier USING (hour_start, page_title)
    WHERE hour_start IN (SELECT hour_start FROM earlier)
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY round(trend_score, 6) DESC, page_title)::INT AS place,
       page_title, hour_views, prev_views, trend_score
FROM scored
WHERE trend_score > 0
QUALIFY place <= 5
