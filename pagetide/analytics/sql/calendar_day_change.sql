-- uses: filled_days
SELECT today.*,
       today.daily_views - yesterday.daily_views AS day_change,
       today.daily_views - last_week.daily_views AS week_change
FROM filled_days AS today
LEFT JOIN filled_days AS yesterday ON yesterday.page_title = today.page_title AND yesterday.date = today.date - 1
LEFT JOIN filled_days AS last_week ON last_week.page_title = today.page_title AND last_week.date = today.date - 7
WHERE today.daily_views > 0 OR yesterday.daily_views > 0
