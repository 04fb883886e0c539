-- uses: top_lists
SELECT page_title, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS listed_days,
       min(rank) AS best_rank, sum(daily_views)::BIGINT AS streak_views,
       max(date) = (SELECT max(date) FROM top_lists) AS ongoing
FROM (SELECT *, date_number - row_number() OVER (PARTITION BY page_title ORDER BY date) AS streak FROM top_lists)
GROUP BY page_title, streak
