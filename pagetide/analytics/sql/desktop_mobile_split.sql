-- uses: bronze_rows
SELECT *, mobile_views / nullif(desktop_views + mobile_views, 0) AS mobile_share
FROM (SELECT date_trunc('month', date)::DATE AS month_start, page_title,
             sum(if(domain_code = 'en', positive_views, 0))::BIGINT AS desktop_views,
             sum(if(domain_code = 'en.m', positive_views, 0))::BIGINT AS mobile_views
      FROM bronze_rows
      WHERE is_article AND date IS NOT NULL
      GROUP BY ALL)
