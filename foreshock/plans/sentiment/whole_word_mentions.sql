-- uses: mentions_of_any_age, name_words
SELECT DISTINCT entry_id, ticker, run_date, via
FROM mentions_of_any_age LEFT JOIN name_words USING (ticker)
WHERE age_days <= 7
  AND regexp_matches(text,
      '(^|[^\pL\pN])(redundanc|(layoffs?|retrenchment|restructuring|downsizing|workforce reduction|job cuts?'
      || '|headcount reduction|severance|mass termination|reduction in force|rif)($|[^\pL\pN]))')
  AND CASE WHEN via = 'own_feed' THEN true
           ELSE regexp_matches(text, '(^|[^\pL\pN])' || regexp_escape(word) || '($|[^\pL\pN])') END
