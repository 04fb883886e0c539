-- uses: filled_days
WITH series AS (
    SELECT * FROM filled_days
    WHERE page_title IN (SELECT page_title FROM filled_days GROUP BY 1 ORDER BY sum(daily_views) DESC, 1 LIMIT 500)
)
SELECT a.page_title AS title_a, b.page_title AS title_b, corr(a.daily_views, b.daily_views) AS correlation,
       count(*) FILTER (a.daily_views > 0 AND b.daily_views > 0)::INT AS shared_days
FROM series AS a JOIN series AS b USING (date)
WHERE a.page_title < b.page_title
GROUP BY title_a, title_b
HAVING isfinite(correlation) AND round(correlation, 6) >= 0.8
