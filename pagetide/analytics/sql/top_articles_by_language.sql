-- uses: bronze_rows
SELECT lang, date,
       row_number() OVER (PARTITION BY lang, date ORDER BY daily_views DESC, page_title)::INT AS rank_volume,
       page_title, daily_views
FROM (SELECT lang, date, page_title, sum(positive_views)::BIGINT AS daily_views
      FROM bronze_rows JOIN site_codes USING (domain_code)
      WHERE site_kind = 'encyclopedia' AND lang IS NOT NULL AND date IS NOT NULL
        AND page_title IS NOT NULL AND rejected_prefix IS NULL
      GROUP BY ALL)
QUALIFY rank_volume <= 20
