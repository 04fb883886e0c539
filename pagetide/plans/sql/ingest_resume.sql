SELECT url,
       regexp_replace(url, '^.*pageviews-(\d{4})(\d\d)(\d\d)-\d{6}\.gz$', 'bronze/year=\1/month=\2/day=\3/')
           || split_part(url, '/', -1) AS bronze_key,
       coalesce(attempts, 0) AS attempts,
       outcome AS last_outcome,
       CASE WHEN outcome = 'ok' AND (modified_at IS NULL OR modified_at <= started_at) THEN 'skipped'
            WHEN http_status < 400 AND body IS NOT NULL THEN 'landed'
            ELSE 'failed' END AS action
FROM dump_files
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY url) AS attempts
           FROM upload_log
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY started_at DESC, attempt_id DESC) = 1) USING (url)
WHERE regexp_matches(url, 'pageviews-\d{8}-\d{6}\.gz$')
