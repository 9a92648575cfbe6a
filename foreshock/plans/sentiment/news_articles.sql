WITH pages AS (
    SELECT response_id, ticker, fetched_at::DATE AS run_date,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.articles[*]') AS articles
    FROM news_responses
)
SELECT response_id, article_no, ticker, run_date,
       regexp_replace(concat(article ->> 'title', ' ', article ->> 'description'),
                      '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS article_text,
       try_strptime(article ->> 'publishedAt', '%Y-%m-%dT%H:%M:%SZ') AS published_at
FROM (SELECT *, unnest(articles) AS article, generate_subscripts(articles, 1)::INT AS article_no FROM pages)
