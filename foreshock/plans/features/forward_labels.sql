-- uses: daily_closes
SELECT days.ticker, trade_date, min(event_date) AS next_event_date,
       coalesce(min(event_date) <= trade_date + 90, false)::INT AS label
FROM daily_closes AS days
LEFT JOIN confirmed_layoffs AS layoff ON layoff.ticker = days.ticker AND event_date >= trade_date
GROUP BY days.ticker, trade_date
