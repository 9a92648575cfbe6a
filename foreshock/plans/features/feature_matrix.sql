-- uses: labelled_market, fundamentals_table, sentiment_table, complete_months
SELECT market.* EXCLUDE (label), debt_to_equity, current_ratio, profit_margin,
       coalesce(sentiment_score, 0) AS sentiment_score, coalesce(sentiment_score_ma7d, 0) AS sentiment_score_ma7d,
       coalesce(mention_velocity, 0) AS mention_velocity,
       unemployment_rate_total, layoff_rate_total, layoff_rate_tech, label
FROM labelled_market AS market
ASOF LEFT JOIN fundamentals_table AS report ON report.ticker = market.ticker AND trade_date >= fiscal_date
ASOF LEFT JOIN complete_months ON trade_date >= month_end
LEFT JOIN sentiment_table AS mood ON mood.ticker = market.ticker AND run_date = trade_date
