-- uses: silver_days, recomputed_days
SELECT date,
       count(*) FILTER (s.year = r.year AND s.daily_views IS NOT DISTINCT FROM r.daily_views) AS equal_titles,
       count(*) FILTER (s.year = r.year AND s.daily_views IS DISTINCT FROM r.daily_views) AS differing_titles,
       count(*) FILTER (r.year IS NULL) AS stored_only,
       count(*) FILTER (s.year IS NULL) AS recomputed_only,
       coalesce(sum(s.daily_views), 0)::BIGINT AS stored_views,
       coalesce(sum(r.daily_views), 0)::BIGINT AS recomputed_views
FROM silver_days AS s FULL JOIN recomputed_days AS r USING (date, page_title)
GROUP BY date
