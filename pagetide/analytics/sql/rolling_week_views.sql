-- uses: active_days
SELECT *, row_number() OVER (PARTITION BY date ORDER BY views_7d DESC, page_title)::INT AS rank_7d
FROM (SELECT d.date, page_title, d.daily_views,
             sum(past.daily_views) FILTER (d.date - past.date < 7)::BIGINT AS views_7d,
             sum(past.daily_views)::BIGINT AS views_28d,
             count(*) FILTER (d.date - past.date < 7)::INT AS active_days_7d
      FROM active_days AS d JOIN active_days AS past USING (page_title)
      WHERE d.date - past.date BETWEEN 0 AND 27
      GROUP BY ALL)
