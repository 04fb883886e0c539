-- The stored silver rows that have a real date.
SELECT try(make_date(year, month, day)) AS date, page_title, year, month, day, daily_views
FROM daily_totals
WHERE date IS NOT NULL
