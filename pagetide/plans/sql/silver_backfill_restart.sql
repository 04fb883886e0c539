-- uses: recomputed_days
SELECT date, count(*) AS silver_rows, sum(daily_views)::BIGINT AS total_views FROM recomputed_days GROUP BY date
