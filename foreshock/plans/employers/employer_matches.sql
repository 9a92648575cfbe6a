-- Every employer compared with every company.
--
-- With enough filler between the characters of one text, the other can match or overwrite any of it, so their edit
-- distance is the filled length less their longest common subsequence. That distance counts bytes, so each character is
-- first replaced by one that stands for its place in the company's name.
-- uses: name_forms
WITH pairs AS (
    SELECT employer.form, tracked.form AS target, company_id, ticker,
           length(employer.form) + length(tracked.form) AS lengths, repeat('!', length(employer.form)) AS filler
    FROM (SELECT DISTINCT form FROM name_forms JOIN layoff_notices ON name = company WHERE form <> '') AS employer
    JOIN (FROM name_forms JOIN companies ON name = company_name) AS tracked
      ON 5 * abs(length(employer.form) - length(tracked.form)) <= length(employer.form) + length(tracked.form)
),
recoded AS (
    SELECT form, company_id, ticker, lengths,
           array_to_string([chr(34 + instr(target, c)::INT) FOR c IN string_split(form, '')], '') AS plain,
           filler || array_to_string([chr(34 + instr(target, c)::INT) || filler FOR c IN string_split(target, '')], '')
               AS filled
    FROM pairs
),
best AS (
    SELECT form, ticker, 200 * (length(filled) - levenshtein(plain, filled)) / lengths AS similarity
    FROM recoded
    WHERE similarity >= 80
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY similarity DESC, company_id) = 1
)
SELECT name AS company, ticker, similarity
FROM name_forms LEFT JOIN best USING (form)
WHERE name IN (SELECT company FROM layoff_notices)
