-- uses: bronze_rows
SELECT date_trunc('month', date)::DATE AS month_start, depth,
       if(depth >= 1, coalesce(site_kind, 'unknown'), 'all') AS site_kind,
       if(depth >= 2, coalesce(lang, 'unknown'), 'all') AS lang,
       if(depth >= 3, coalesce(platform, 'unknown'), 'all') AS platform,
       count(*) AS row_count, sum(positive_views)::BIGINT AS total_views, count(DISTINCT page_title) AS titles
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM bronze_rows LEFT JOIN site_codes USING (domain_code))
WHERE date IS NOT NULL
GROUP BY ALL
