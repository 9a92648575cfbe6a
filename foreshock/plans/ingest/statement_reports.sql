-- uses: vendor_reports
SELECT response_id, report_no, ticker, report_kind, fiscal_date,
       current_assets, current_liabilities, long_term_debt, equity, net_income, revenue,
       ticker IS NOT NULL AND fiscal_date IS NOT NULL AND row_number() OVER versions = 1 AS is_current
FROM vendor_reports
WHERE report_kind IN ('balance_sheet', 'income_statement')
WINDOW versions AS (PARTITION BY ticker, report_kind, fiscal_date ORDER BY response_id DESC, report_no DESC)
