-- The articles of the pages that count, each with its tone.
-- uses: news_articles
WITH counted AS (
    SELECT max(response_id) AS response_id
    FROM news_responses
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.articles') = 'ARRAY'
    GROUP BY ticker, fetched_at::DATE, page_no
),
sums AS (
    SELECT response_id, article_no, sum(valence) / sqrt(sum(valence) ** 2 + 15) AS compound
    FROM (SELECT response_id, article_no, unnest(regexp_extract_all(lower(article_text), '\pL+')) AS word
          FROM news_articles)
    JOIN tone_lexicon USING (word)
    GROUP BY response_id, article_no
)
SELECT response_id, article_no, article_text,
       CASE WHEN article_text <> '' THEN coalesce((compound >= 0.05)::INT - (compound <= -0.05)::INT, 0) END AS tone
FROM news_articles JOIN counted USING (response_id) LEFT JOIN sums USING (response_id, article_no)
