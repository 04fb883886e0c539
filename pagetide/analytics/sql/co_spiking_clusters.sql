-- uses: active_days
WITH RECURSIVE spikes AS (
    SELECT *, count(*) OVER (PARTITION BY page_title)::INT AS spike_days
    FROM (SELECT date, page_title FROM active_days
          QUALIFY daily_views >= 500
              AND daily_views >= 5 * lag(daily_views) OVER (PARTITION BY page_title ORDER BY date))
    QUALIFY spike_days >= 3
), links AS (
    SELECT a.page_title AS one, b.page_title AS other
    FROM spikes AS a JOIN spikes AS b USING (date)
    GROUP BY one, other, a.spike_days, b.spike_days
    HAVING count(*) >= 3 AND 10 * count(*) >= 6 * (a.spike_days + b.spike_days - count(*))
), reach AS (
    SELECT page_title, spike_days, page_title AS reached FROM spikes
    UNION
    SELECT page_title, spike_days, other FROM reach JOIN links ON one = reached
)
SELECT page_title, spike_days, min(reached) AS cluster_title, count(*) AS cluster_size FROM reach GROUP BY ALL
