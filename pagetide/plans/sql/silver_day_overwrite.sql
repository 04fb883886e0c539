-- uses: recomputed_days
SELECT year, month, day, page_title, daily_views FROM daily_totals WHERE (year, month, day) <> (2026, 3, 15)
UNION ALL
SELECT * EXCLUDE (date) FROM recomputed_days WHERE date = DATE '2026-03-15'
