-- uses: filled_days
WITH peaks AS (
    SELECT page_title, first(date ORDER BY daily_views DESC, date) AS peak_date, max(daily_views) AS peak_views
    FROM filled_days
    GROUP BY page_title
)
SELECT page_title, peak_date, peak_views,
       min(date - peak_date) FILTER (date > peak_date AND 2 * daily_views <= peak_views)::INT AS half_life_days,
       min(date - peak_date) FILTER (date > peak_date AND 10 * daily_views <= peak_views)::INT AS tenth_life_days,
       peak_views / sum(daily_views) AS peak_share
FROM peaks JOIN filled_days USING (page_title)
WHERE peak_views >= 500
GROUP BY page_title, peak_date, peak_views
