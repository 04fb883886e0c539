-- Each date's 500 most viewed titles.
-- uses: active_days
SELECT *, row_number() OVER (PARTITION BY date ORDER BY daily_views DESC, page_title)::INT AS rank
FROM active_days
QUALIFY rank <= 500
