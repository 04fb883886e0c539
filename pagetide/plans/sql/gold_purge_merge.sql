-- uses: gold_growth_month, month_growth
WITH purged AS (
    SELECT date, page_title,
           row_number() OVER (PARTITION BY date ORDER BY daily_views DESC NULLS LAST, page_title)::INT AS rank_volume,
           row_number() OVER (PARTITION BY date ORDER BY view_delta_pct DESC, page_title)::INT AS rank_trending
    FROM month_growth
    WHERE page_title NOT IN (SELECT page_title FROM traffic_labels WHERE is_automated = 1)
    QUALIFY rank_volume <= 500 OR rank_trending <= 500
)
SELECT date, page_title,
       CASE WHEN n.rank_volume IS NULL THEN 'delete' WHEN o.rank_volume IS NULL THEN 'insert' ELSE 'update' END
           AS change,
       o.rank_volume AS old_rank_volume, o.rank_trending AS old_rank_trending,
       n.rank_volume AS new_rank_volume, n.rank_trending AS new_rank_trending
FROM gold_growth_month AS o FULL JOIN purged AS n USING (date, page_title)
WHERE o.rank_volume IS DISTINCT FROM n.rank_volume OR o.rank_trending IS DISTINCT FROM n.rank_trending
