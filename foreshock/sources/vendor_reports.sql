-- Every report in the vendors' responses, typed.
WITH listed AS (
    SELECT response_id, ticker, report_kind, fetched_at,
           CASE WHEN report_kind = 'ratios' THEN json_extract(document, '$[*]')
                ELSE json_extract(document, '$.quarterlyReports[*]') END AS reports
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM statement_responses)
),
reports AS (
    SELECT * EXCLUDE (reports), unnest(reports) AS report, generate_subscripts(reports, 1)::INT AS report_no
    FROM listed
),
fields AS (
    SELECT * EXCLUDE (report),
           CASE WHEN report_kind = 'ratios' THEN report ->> 'date' ELSE report ->> 'fiscalDateEnding' END AS date_text,
           list_transform(
               json_extract_string(report, [
                   'totalCurrentAssets', 'totalCurrentLiabilities', 'longTermDebt', 'totalShareholderEquity',
                   'netIncome', 'totalRevenue', 'debtEquityRatio', 'currentRatio', 'netProfitMargin']),
               lambda amount: CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                   THEN try_cast(amount AS DOUBLE) END) AS amounts
    FROM reports
)
SELECT response_id, report_no, ticker, report_kind, fetched_at,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE) END AS fiscal_date,
       amounts[1] AS current_assets, amounts[2] AS current_liabilities, amounts[3] AS long_term_debt,
       amounts[4] AS equity, amounts[5] AS net_income, amounts[6] AS revenue,
       amounts[7] AS debt_to_equity, amounts[8] AS current_ratio, amounts[9] AS profit_margin
FROM fields
