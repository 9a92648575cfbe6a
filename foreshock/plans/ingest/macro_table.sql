WITH answers AS (
    SELECT response_id, json_extract(document, '$.Results.series[*]') AS listed
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM macro_responses)
    WHERE (document ->> 'status') = 'REQUEST_SUCCEEDED'
),
series AS (
    SELECT response_id, series_no, item ->> 'seriesID' AS code, json_extract(item, '$.data[*]') AS points
    FROM (SELECT response_id, unnest(listed) AS item, generate_subscripts(listed, 1) AS series_no FROM answers)
),
points AS (
    SELECT response_id, series_no, point_no, code,
           point ->> 'year' AS year_text, point ->> 'period' AS period_text, point ->> 'value' AS value_text
    FROM (SELECT *, unnest(points) AS point, generate_subscripts(points, 1) AS point_no FROM series)
),
latest AS (
    SELECT code, last_day(try_cast(year_text || '-' || period_text[2:] || '-01' AS DATE)) AS month_end,
           last(try_cast(value_text AS DOUBLE) ORDER BY response_id, series_no, point_no) AS rate
    FROM points
    WHERE code IN ('UR_ALL', 'LR_ALL', 'LR_TECH', 'LR_FIN', 'LR_RETAIL')
      AND regexp_full_match(year_text, '\d{4}')
      AND regexp_full_match(period_text, 'M(0[1-9]|1[0-2])')
      AND regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    GROUP BY ALL
)
SELECT month_end,
       max(rate) FILTER (code = 'UR_ALL') AS unemployment_rate_total,
       max(rate) FILTER (code = 'LR_ALL') AS layoff_rate_total,
       max(rate) FILTER (code = 'LR_TECH') AS layoff_rate_tech,
       max(rate) FILTER (code = 'LR_FIN') AS layoff_rate_finance,
       max(rate) FILTER (code = 'LR_RETAIL') AS layoff_rate_retail
FROM latest
GROUP BY month_end
