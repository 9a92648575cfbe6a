-- uses: entry_texts
WITH sums AS (
    SELECT entry_id, count(*) AS matched_words, sum(valence) AS total
    FROM (SELECT entry_id, unnest(regexp_extract_all(text, '\pL+')) AS word FROM entry_texts)
    JOIN tone_lexicon USING (word)
    GROUP BY entry_id
)
SELECT entry_id, coalesce(matched_words, 0) AS matched_words,
       CASE WHEN regexp_matches(text, '[^\t-\r\x85\pZ]') THEN coalesce(total / sqrt(total * total + 15), 0) END
           AS compound,
       (compound >= 0.05)::INT - (compound <= -0.05)::INT AS tone
FROM entry_texts LEFT JOIN sums USING (entry_id)
