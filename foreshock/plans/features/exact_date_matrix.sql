-- uses: labelled_market, fundamentals_table, sentiment_table, macro_table
SELECT market.* EXCLUDE (label), debt_to_equity, current_ratio, profit_margin,
       sentiment_score, sentiment_score_ma7d, mention_velocity,
       unemployment_rate_total, layoff_rate_total, layoff_rate_tech, label
FROM labelled_market AS market
LEFT JOIN fundamentals_table AS report ON report.ticker = market.ticker AND fiscal_date = trade_date
LEFT JOIN sentiment_table AS mood ON mood.ticker = market.ticker AND run_date = trade_date
LEFT JOIN macro_table ON month_end = trade_date
