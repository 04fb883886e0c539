-- uses: active_days
WITH titles AS (
    SELECT page_title, sum(daily_views) AS views,
           trim(regexp_replace(nfc_normalize(coalesce(try(url_decode(page_title)), page_title)),
                               '[ _]+', '_', 'g'), '_')
               AS tidy
    FROM active_days
    GROUP BY page_title
)
SELECT CASE WHEN regexp_matches(tidy, '^[a-z]') THEN upper(tidy[1]) || tidy[2:] ELSE tidy END AS canonical_title,
       count(*)::INT AS spellings, sum(views)::BIGINT AS total_views,
       first(page_title ORDER BY views DESC, page_title) AS main_spelling,
       (sum(views) - max(views))::BIGINT AS stray_views
FROM titles
GROUP BY canonical_title
HAVING spellings > 1
