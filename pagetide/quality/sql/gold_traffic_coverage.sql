-- uses: month_growth, gold_growth_month
SELECT date, count(*) AS silver_rows, coalesce(sum(s.daily_views), 0)::BIGINT AS silver_views,
       count(rank_volume) AS gold_rows, coalesce(sum(g.daily_views), 0)::BIGINT AS gold_views,
       count(*) FILTER (rank_volume > 500) AS trending_only_rows,
       CASE WHEN silver_views > 0 THEN gold_views / silver_views END AS coverage
FROM month_growth AS s LEFT JOIN gold_growth_month AS g USING (date, page_title)
GROUP BY date
