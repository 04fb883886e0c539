-- uses: active_days
SELECT row_number() OVER ranking AS place, *, sum(total_views) OVER ranking::BIGINT AS cumulative_views,
       cumulative_views / sum(total_views) OVER () AS cumulative_share,
       CASE WHEN 100 * (cumulative_views - total_views) < 80 * sum(total_views) OVER () THEN 'head'
            WHEN 100 * (cumulative_views - total_views) < 95 * sum(total_views) OVER () THEN 'middle'
            ELSE 'tail' END AS band
FROM (SELECT page_title, sum(daily_views)::BIGINT AS total_views FROM active_days GROUP BY page_title)
WINDOW ranking AS (ORDER BY total_views DESC, page_title)
