-- uses: top_lists
WITH compared AS (
    SELECT date_number, page_title, rank, old_rank, is_first, old_rank - rank AS gain
    FROM (SELECT *, date = min(date) OVER (PARTITION BY page_title) AS is_first FROM top_lists)
    FULL JOIN (SELECT date_number + 1 AS date_number, page_title, rank AS old_rank FROM top_lists)
        USING (date_number, page_title)
)
SELECT date, count(gain)::INT AS stayed, count(*) FILTER (is_first)::INT AS debuts,
       count(*) FILTER (NOT is_first AND old_rank IS NULL)::INT AS comebacks,
       count(*) FILTER (rank IS NULL)::INT AS exits,
       first(page_title ORDER BY gain DESC, page_title) FILTER (gain > 0) AS top_climber,
       max(gain) FILTER (gain > 0) AS climb
FROM compared JOIN (SELECT DISTINCT date_number, date FROM top_lists) USING (date_number)
WHERE date_number > 1
GROUP BY date
