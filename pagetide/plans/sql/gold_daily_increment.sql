-- uses: gold_growth_month
SELECT * EXCLUDE (year, month, day) FROM gold_growth_month WHERE day >= 29
