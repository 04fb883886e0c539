SELECT f.url, count(attempt_id) AS attempts,
       min(epoch_us(started_at) - epoch_us(modified_at)) FILTER (outcome = 'ok') // 1000000 AS delay_seconds,
       CASE WHEN delay_seconds IS NOT NULL THEN 'landed' WHEN attempts > 0 THEN 'failing' ELSE 'untried' END AS status
FROM dump_files AS f
LEFT JOIN upload_log AS a ON a.url = f.url AND started_at BETWEEN modified_at AND modified_at + INTERVAL 12 HOUR
WHERE http_status < 400 AND modified_at IS NOT NULL
GROUP BY f.url
