-- uses: active_days
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY page_title ORDER BY date)::INT AS step FROM active_days
), smoothed AS (
    SELECT page_title, date, step, daily_views::DOUBLE AS level, 0::DOUBLE AS trend FROM steps WHERE step = 1
    UNION ALL
    SELECT s.page_title, s.date, s.step, 0.5 * daily_views + 0.5 * (level + trend) AS new_level,
           0.25 * (new_level - level) + 0.75 * trend
    FROM smoothed JOIN steps AS s ON s.page_title = smoothed.page_title AND s.step = smoothed.step + 1
)
SELECT page_title, date AS last_date, step AS days_used, level AS smoothed_views, level + trend AS next_views
FROM smoothed
QUALIFY step = max(step) OVER (PARTITION BY page_title)
