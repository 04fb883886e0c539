-- uses: report_days
SELECT row_number() OVER (ORDER BY date DESC, daily_views DESC, page_title) AS place,
       date, page_title, daily_views, prev_day_views
FROM report_days
WHERE date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
