-- uses: vendor_reports
WITH latest AS (
    SELECT *
    FROM vendor_reports
    WHERE ticker IS NOT NULL AND fiscal_date IS NOT NULL
    WINDOW versions AS (PARTITION BY ticker, report_kind, fiscal_date ORDER BY response_id DESC, report_no DESC)
    QUALIFY row_number() OVER versions = 1
),
computed AS (
    SELECT ticker, fiscal_date,
           sheet.long_term_debt / nullif(sheet.equity, 0) AS debt_to_equity,
           sheet.current_assets / nullif(sheet.current_liabilities, 0) AS current_ratio,
           income.net_income / nullif(income.revenue, 0) AS profit_margin,
           'statements' AS provider
    FROM (FROM latest WHERE report_kind = 'balance_sheet') AS sheet
    LEFT JOIN (FROM latest WHERE report_kind = 'income_statement') AS income USING (ticker, fiscal_date)
)
SELECT * FROM computed
UNION ALL
SELECT ticker, fiscal_date, debt_to_equity, current_ratio, profit_margin, 'ratios'
FROM latest
WHERE report_kind = 'ratios' AND ticker NOT IN (SELECT ticker FROM computed)
