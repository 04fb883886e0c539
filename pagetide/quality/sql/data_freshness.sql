-- uses: bronze_rows
WITH dates AS (
    SELECT 'bronze' AS source, date FROM bronze_rows
    UNION ALL SELECT 'silver', try(make_date(year, month, day)) FROM daily_totals
    UNION ALL SELECT 'dashboard', try_cast(regexp_extract(date, '^\d{4}-\d\d-\d\d') AS DATE) FROM dashboard_feed
)
SELECT layer, count(source) AS row_count, count(source) - count(date) AS undated_rows,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT date)::INT AS dates_present,
       (max(date) - min(date) + 1 - count(DISTINCT date))::INT AS dates_missing,
       (max(max(date)) OVER () - max(date))::INT AS days_behind
FROM (VALUES ('bronze'), ('silver'), ('dashboard')) AS layers(layer) LEFT JOIN dates ON source = layer
GROUP BY layer
