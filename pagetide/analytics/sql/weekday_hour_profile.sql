-- uses: bronze_rows
SELECT *, total_views / days_seen AS avg_views,
       avg_views / nullif(sum(total_views / days_seen) OVER (PARTITION BY domain_code), 0) AS week_share
FROM (SELECT domain_code, isodow(hour_start)::INT AS weekday, hour(hour_start)::INT AS hour_of_day,
             sum(positive_views)::BIGINT AS total_views, count(DISTINCT hour_start)::INT AS days_seen
      FROM bronze_rows
      WHERE is_article AND hour_start IS NOT NULL
      GROUP BY ALL)
