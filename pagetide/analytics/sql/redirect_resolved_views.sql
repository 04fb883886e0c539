-- uses: active_days
WITH RECURSIVE redirects AS (
    SELECT from_title, to_title FROM title_redirects
    QUALIFY row_number() OVER (PARTITION BY from_title ORDER BY changed_at DESC, to_title NULLS LAST) = 1
        AND to_title IS NOT NULL
), titles AS (
    SELECT page_title, sum(daily_views)::BIGINT AS own_views FROM active_days GROUP BY page_title
), walks AS (
    SELECT page_title, page_title AS reached, [page_title] AS visited FROM titles
    UNION ALL
    SELECT page_title, to_title, list_append(visited, to_title)
    FROM walks JOIN redirects ON from_title = reached
    WHERE NOT list_contains(visited, to_title)
)
SELECT page_title, coalesce(reached, page_title) AS final_title, (len(visited) - 1)::INT AS hops,
       CASE WHEN hops = 0 THEN 'direct' WHEN hops > 0 THEN 'redirected' ELSE 'loop' END AS status,
       own_views, sum(own_views) OVER (PARTITION BY final_title)::BIGINT AS merged_views
FROM titles
LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT from_title FROM redirects)) USING (page_title)
