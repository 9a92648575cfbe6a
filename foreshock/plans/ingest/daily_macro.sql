-- uses: macro_table
WITH calendar AS (
    SELECT unnest(generate_series(min(month_end), max(month_end), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM macro_table
)
SELECT * FROM calendar ASOF JOIN macro_table ON calendar_date >= month_end
