-- uses: bronze_rows
WITH hours AS (
    SELECT hour_start, count(DISTINCT line_id) AS line_count, min(landed_utc) AS first_landed_at
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
          FROM bronze_rows)
    LEFT JOIN bronze_rows USING (hour_start)
    GROUP BY hour_start
)
SELECT *, median(nullif(line_count, 0)) OVER (PARTITION BY hour(hour_start)) AS typical_lines,
       CASE WHEN line_count = 0 THEN 'missing'
            WHEN line_count < typical_lines / 2 THEN 'thin'
            WHEN first_landed_at > hour_start + INTERVAL 3 HOUR THEN 'late'
            ELSE 'ok' END AS status
FROM hours
