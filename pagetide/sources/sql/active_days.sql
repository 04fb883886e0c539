-- The days on which an article was read, with the date's place among all such dates.
-- uses: silver_days
SELECT date, page_title, daily_views, dense_rank() OVER (ORDER BY date) AS date_number
FROM silver_days
WHERE daily_views > 0
