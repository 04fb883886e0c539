-- uses: active_days
WITH RECURSIVE sweeps AS (
    SELECT page_title, list(daily_views::HUGEINT) AS kept,
           count(*) AS all_days, sum(daily_views) AS all_views, 0 AS sweep
    FROM active_days
    GROUP BY page_title
    UNION ALL
    SELECT page_title, next_kept, all_days, all_views, sweep + 1
    FROM (SELECT *, [v FOR v IN kept IF n * v <= s OR (n * v - s) * (n * v - s) <= 9 * (n * q - s * s)] AS next_kept
          FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([v * v FOR v IN kept]) AS q FROM sweeps))
    WHERE len(next_kept) < n
)
SELECT page_title, list_sum(kept) / len(kept) AS baseline_views, len(kept)::INT AS normal_days,
       (all_days - len(kept))::INT AS spike_days,
       all_views - list_sum(kept) - spike_days * baseline_views AS excess_views, sweep AS rounds
FROM sweeps
QUALIFY sweep = max(sweep) OVER (PARTITION BY page_title)
