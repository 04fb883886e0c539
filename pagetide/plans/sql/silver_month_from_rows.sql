-- uses: recomputed_days
SELECT * EXCLUDE (date) FROM recomputed_days WHERE year = 2026 AND month = 3
