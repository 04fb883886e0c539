-- uses: active_days
WITH numbered AS (
    SELECT date,
           row_number() OVER (PARTITION BY date ORDER BY (v - p) / p * 100 DESC, page_title) AS a,
           row_number() OVER (PARTITION BY date ORDER BY round((v - p) * ln(1 + v), 6) DESC, page_title) AS b
    FROM (SELECT *, daily_views AS v, lag(daily_views) OVER (PARTITION BY page_title ORDER BY date) AS p
          FROM active_days)
    WHERE p >= 500
)
SELECT date, count(*) AS eligible_titles, count(*) FILTER (a <= 20 AND b <= 20)::INT AS shared_top_twenty,
       bool_or(a = 1 AND b = 1) AS same_leader, CASE WHEN count(*) > 1 THEN corr(a, b) END AS rank_correlation
FROM numbered
GROUP BY date
