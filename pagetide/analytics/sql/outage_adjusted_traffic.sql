-- uses: bronze_rows
WITH hours AS (
    SELECT hour_start::DATE AS date, hour(hour_start) AS hour_of_day, sum(positive_views) AS hour_views
    FROM bronze_rows
    WHERE is_article AND hour_start IS NOT NULL
    GROUP BY hour_start
), typical AS (
    SELECT hour_of_day, median(hour_views::DOUBLE) AS typical_views FROM hours GROUP BY hour_of_day
), dates AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date,
           (SELECT sum(typical_views) FROM typical) AS whole_day
    FROM hours
)
SELECT date, count(hour_of_day)::INT AS hours_present, coalesce(sum(hour_views), 0)::BIGINT AS total_views,
       coalesce(sum(typical_views), 0) / nullif(whole_day, 0) AS day_covered,
       coalesce(sum(hour_views) / nullif(sum(typical_views), 0), 1) * whole_day AS adjusted_views
FROM dates LEFT JOIN hours USING (date) LEFT JOIN typical USING (hour_of_day)
GROUP BY date, whole_day
