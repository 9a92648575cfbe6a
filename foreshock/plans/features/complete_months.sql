-- uses: macro_table
SELECT month_end, unemployment_rate_total, layoff_rate_total,
       coalesce(layoff_rate_tech, layoff_rate_total) AS layoff_rate_tech
FROM macro_table
WHERE unemployment_rate_total IS NOT NULL AND layoff_rate_total IS NOT NULL
