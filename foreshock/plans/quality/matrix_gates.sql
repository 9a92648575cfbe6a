WITH measures AS (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS gate_no,
           unnest(['columns', 'not_empty', 'null_tickers', 'critical_columns', 'blank_tickers', 'positive_labels'])
               AS gate,
           unnest([0, count(*), count(*) - count(ticker),
                   least(count(*) FILTER (NOT isnan(close_price)), count(*) FILTER (NOT isnan(vol_7d)),
                         count(*) FILTER (NOT isnan(vol_14d))),
                   count(*) FILTER (regexp_full_match(ticker, '[\t-\r\x85\pZ]*')),
                   count(*) FILTER (label = 1)]) AS measured
    FROM feature_archive
),
gated AS (SELECT *, (measured > 0) = (gate_no IN (2, 4, 6)) AS passed FROM measures)
SELECT *, gate_no IS NOT DISTINCT FROM (SELECT min(gate_no) FROM gated WHERE NOT passed) AS blocking FROM gated
