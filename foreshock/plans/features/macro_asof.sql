-- uses: daily_closes, complete_months
SELECT ticker, trade_date, complete_months.*
FROM daily_closes ASOF LEFT JOIN complete_months ON trade_date >= month_end
