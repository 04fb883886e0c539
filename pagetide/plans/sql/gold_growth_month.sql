-- uses: month_growth
SELECT *,
       row_number() OVER (PARTITION BY date ORDER BY daily_views DESC NULLS LAST, page_title)::INT AS rank_volume,
       row_number() OVER (PARTITION BY date ORDER BY view_delta_pct DESC, page_title)::INT AS rank_trending
FROM month_growth
QUALIFY rank_volume <= 500 OR rank_trending <= 500
