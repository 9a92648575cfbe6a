-- The ledger of vendor responses, apart from the attempt in which each was written.
SELECT response_id, ticker, report_kind,
       coalesce(json_array_length(document, if(report_kind = 'ratios', '$', '$.quarterlyReports')), 0)::INT AS reports,
       CASE WHEN reports > 0 THEN 'loaded' WHEN json_type(document) IN ('OBJECT', 'ARRAY') THEN 'empty'
            ELSE 'unreadable' END AS outcome
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM statement_responses)
