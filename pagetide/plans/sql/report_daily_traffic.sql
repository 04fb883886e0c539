-- uses: report_days
SELECT date, sum(daily_views)::BIGINT AS total_views FROM report_days GROUP BY date ORDER BY date
