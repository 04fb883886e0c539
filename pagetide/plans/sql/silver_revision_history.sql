-- uses: bronze_rows
WITH lines AS (
    SELECT date, page_title, views, min(landed_utc) AS landed
    FROM bronze_rows
    WHERE is_article AND date IS NOT NULL
    GROUP BY line_id, file_path, domain_code, page_title, count_views, response_size, date, views
), runs AS (
    SELECT date, page_title, sum(views) AS added,
           greatest(date + INTERVAL 30 HOUR,
                    CASE WHEN landed::TIME <= TIME '06:00' THEN landed::DATE ELSE landed::DATE + 1 END
                        + INTERVAL 6 HOUR) AS valid_from
    FROM lines
    GROUP BY date, page_title, valid_from
)
SELECT date, page_title, valid_from, lead(valid_from) OVER versions AS valid_to,
       (sum(added) OVER versions)::BIGINT AS daily_views
FROM runs
WINDOW versions AS (PARTITION BY date, page_title ORDER BY valid_from)
