-- uses: report_days
SELECT *,
       row_number() OVER (PARTITION BY date ORDER BY daily_views DESC, page_title)::INT AS rank_volume,
       row_number() OVER (PARTITION BY date
                          ORDER BY round(trend_score, 6) DESC NULLS LAST, daily_views DESC, page_title)::INT
           AS rank_trending
FROM report_days
