-- uses: daily_closes, fundamentals_table
SELECT days.ticker, trade_date, lag_days, fiscal_date, debt_to_equity, current_ratio, profit_margin
FROM (SELECT *, trade_date - lag_days AS cutoff FROM daily_closes, (VALUES (0), (45)) AS lags (lag_days)) AS days
ASOF LEFT JOIN fundamentals_table AS report ON report.ticker = days.ticker AND cutoff >= fiscal_date
