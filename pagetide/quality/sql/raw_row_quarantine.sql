-- uses: bronze_rows
SELECT line_id, file_path, domain_code, page_title, count_views,
       CASE WHEN date IS NULL THEN 'no_date'
            WHEN regexp_extract(file_path, 'pageviews-(\d{8})-\d{6}\.gz$', 1) <> strftime(date, '%Y%m%d')
                THEN 'misfiled'
            WHEN domain_code IS NULL OR domain_code = '' THEN 'no_domain'
            WHEN page_title IS NULL OR page_title = '' THEN 'no_title'
            WHEN views IS NULL THEN 'bad_count'
            WHEN views < 0 THEN 'negative_count'
            WHEN views > 2147483647 THEN 'huge_count' END AS reason
FROM bronze_rows
WHERE reason IS NOT NULL
