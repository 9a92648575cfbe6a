-- uses: daily_closes, vendor_reports
WITH reports AS (
    SELECT ticker, fiscal_date, min(fetched_at)::DATE AS known_from
    FROM vendor_reports
    WHERE report_kind IN ('balance_sheet', 'ratios')
    GROUP BY ticker, fiscal_date
)
SELECT days.ticker, trade_date, max(fiscal_date) AS used_fiscal_date,
       max(fiscal_date) FILTER (known_from <= trade_date) AS known_fiscal_date,
       arg_max(greatest(known_from - trade_date, 0), fiscal_date)::INT AS days_early
FROM daily_closes AS days LEFT JOIN reports ON reports.ticker = days.ticker AND fiscal_date <= trade_date
GROUP BY days.ticker, trade_date
