-- uses: report_days
SELECT row_number() OVER (ORDER BY round(trend_score, 6) DESC, page_title)::INT AS place, *,
       round_even(trend_score, 0)::BIGINT::VARCHAR AS label
FROM report_days
WHERE trend_score IS NOT NULL
  AND date = (SELECT max(date) FROM report_days WHERE date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31')
QUALIFY place <= 20
