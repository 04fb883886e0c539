-- uses: article_hours
SELECT period_start, row_number() OVER (PARTITION BY period_start ORDER BY period_views DESC, page_title)::INT AS place,
       page_title, period_views
FROM (SELECT time_bucket(INTERVAL 6 HOUR, hour_start) - to_hours(earlier) AS period_start, page_title,
             sum(hour_views)::BIGINT AS period_views
      FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM article_hours)
      GROUP BY ALL)
QUALIFY place <= 20
