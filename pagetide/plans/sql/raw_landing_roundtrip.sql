-- uses: bronze_rows
SELECT year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       nullif(domain_code, '') AS domain_code, nullif(page_title, '') AS page_title,
       nullif(count_views, '') AS count_views, nullif(response_size, '') AS response_size
FROM (SELECT *, concat(domain_code, page_title, count_views, response_size) AS text FROM bronze_rows)
WHERE date IS NOT NULL AND text <> '' AND NOT regexp_matches(text, '[[:cntrl:] ]')
