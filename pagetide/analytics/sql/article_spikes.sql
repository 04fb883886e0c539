-- uses: active_days
WITH histories AS (
    SELECT d.date, page_title, d.daily_views, past.daily_views AS past_views,
           median(past.daily_views) OVER (PARTITION BY page_title, d.date) AS middle
    FROM active_days AS d JOIN active_days AS past USING (page_title)
    WHERE d.date - past.date BETWEEN 1 AND 14 AND d.daily_views >= 500
)
SELECT date, page_title, daily_views, count(*)::INT AS history_days, middle AS baseline,
       median(abs(past_views - middle)) AS deviation
FROM histories
GROUP BY date, page_title, daily_views, middle
HAVING history_days >= 7 AND daily_views >= 3 * middle AND daily_views > middle + 6 * deviation
