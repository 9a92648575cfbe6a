-- uses: market_table, notice_labels
SELECT *, EXISTS (FROM notice_labels AS notice
                  WHERE notice.ticker = market.ticker
                    AND event_date BETWEEN trade_date AND trade_date + 90)::INT AS label
FROM market_table AS market
