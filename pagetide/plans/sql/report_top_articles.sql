-- uses: report_days
SELECT row_number() OVER (ORDER BY total_views DESC, page_title)::INT AS place, *,
       CASE WHEN abs(total_views) >= 1e6 THEN printf('%.1fM', total_views / 1e6)
            WHEN abs(total_views) >= 1e3 THEN printf('%.1fK', total_views / 1e3)
            ELSE total_views::VARCHAR END AS label
FROM (SELECT page_title, sum(daily_views)::BIGINT AS total_views
      FROM report_days
      WHERE date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
      GROUP BY page_title)
QUALIFY place <= 20
