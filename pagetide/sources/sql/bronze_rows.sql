-- Bronze rows with the date of their folders, the hour of their file name and their parsed count.
SELECT * EXCLUDE (folders, stamp),
       try(make_date(folders.y::INT, folders.m::INT, folders.d::INT)) AS date,
       date_trunc('hour', try_strptime(stamp, '%Y%m%d-%H%M%S')) AS hour_start,
       CASE WHEN regexp_full_match(count_views, '\s*[+-]?[0-9]+\s*') THEN try_cast(count_views AS BIGINT) END AS views,
       CASE WHEN views > 0 THEN views ELSE 0 END AS positive_views,
       nullif(regexp_extract(page_title,
           '^(Special:|File:|Category:|User:|Talk:|Wikipedia:|Help:|Portal:|Draft:|Main_Page|-)'
       ), '') AS rejected_prefix,
       coalesce(domain_code IN ('en', 'en.m'), false) AS is_english,
       is_english AND page_title IS NOT NULL AND rejected_prefix IS NULL AS is_article,
       timezone('UTC', landed_at) AS landed_utc
FROM (SELECT *,
             regexp_extract(file_path, '/year=(\d+)/month=(\d+)/day=(\d+)/', ['y', 'm', 'd']) AS folders,
             regexp_extract(file_path, 'pageviews-(\d{8}-\d{6})\.gz$', 1) AS stamp
      FROM hourly_views)
