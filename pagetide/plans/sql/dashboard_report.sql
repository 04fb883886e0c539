-- uses: feed_rows
WITH peak AS (
    SELECT date, sum(daily_views) AS views FROM feed_rows GROUP BY date ORDER BY views DESC, date LIMIT 1
), top AS (
    SELECT page_title, sum(daily_views) AS views FROM feed_rows GROUP BY 1 ORDER BY views DESC, page_title LIMIT 1
), figures AS (
    SELECT coalesce(sum(daily_views), 0) AS total_views, count(DISTINCT page_title) AS unique_articles,
           (SELECT date FROM peak) AS peak_date, (SELECT views FROM peak) AS peak_views,
           (SELECT page_title FROM top) AS top_title, (SELECT views FROM top) AS top_views
    FROM feed_rows
), labelled AS (
    SELECT *, [CASE WHEN abs(v) >= 1e6 THEN printf('%.1fM', v / 1e6)
                    WHEN abs(v) >= 1e3 THEN printf('%.1fK', v / 1e3)
                    ELSE printf('%.0f', v) END FOR v IN [total_views, peak_views, top_views]] AS labels
    FROM figures
)
SELECT * EXCLUDE (labels), labels[1] AS total_text, format('{:,}', unique_articles) AS articles_text,
       coalesce(peak_date || ' (' || labels[2] || ')', 'N/A') AS peak_text,
       coalesce(top_title || ' (' || labels[3] || ')', 'N/A') AS top_text
FROM labelled
