-- uses: bronze_rows
SELECT *, total_views / nullif(sum(total_views) OVER (PARTITION BY date), 0) AS day_share
FROM (SELECT date,
             CASE WHEN rejected_prefix IS NOT NULL THEN rejected_prefix
                  WHEN page_title IS NULL THEN 'no_title'
                  WHEN contains(page_title, ':') THEN 'kept_with_colon'
                  ELSE 'kept' END AS title_class,
             count(*) AS row_count, count(DISTINCT page_title) AS titles, sum(positive_views)::BIGINT AS total_views
      FROM bronze_rows
      WHERE is_english AND date IS NOT NULL
      GROUP BY ALL)
