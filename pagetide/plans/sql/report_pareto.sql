-- uses: report_days
SELECT row_number() OVER ranking::INT AS place, *,
       sum(total_views) OVER ranking::BIGINT AS cumulative_views,
       CASE WHEN sum(total_views) OVER () > 0 THEN cumulative_views / sum(total_views) OVER () ELSE 0 END
           AS cumulative_share
FROM (SELECT page_title, sum(daily_views)::BIGINT AS total_views FROM report_days GROUP BY page_title)
WINDOW ranking AS (ORDER BY total_views DESC, page_title)
QUALIFY place <= 20
