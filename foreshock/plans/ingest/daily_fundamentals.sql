-- uses: fundamentals_table
WITH calendar AS (
    SELECT ticker, unnest(generate_series(min(fiscal_date), max(fiscal_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM fundamentals_table
    GROUP BY ticker
)
SELECT calendar.*, fiscal_date, debt_to_equity, current_ratio, profit_margin
FROM calendar
ASOF JOIN fundamentals_table AS report ON report.ticker = calendar.ticker AND calendar_date >= fiscal_date
