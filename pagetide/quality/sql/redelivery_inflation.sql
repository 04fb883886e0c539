-- uses: bronze_rows
SELECT date,
       count(*) FILTER (delivery = 1) AS line_count,
       count(*) FILTER (delivery > 1) AS repeated_rows,
       sum(positive_views) FILTER (delivery = 1)::BIGINT AS true_views,
       coalesce(sum(positive_views) FILTER (delivery > 1), 0)::BIGINT AS repeated_views,
       repeated_views / nullif(true_views, 0) AS inflation
FROM (SELECT *, row_number() OVER (
          PARTITION BY line_id, file_path, domain_code, page_title, count_views, response_size) AS delivery
      FROM bronze_rows
      WHERE is_article AND date IS NOT NULL)
GROUP BY date
