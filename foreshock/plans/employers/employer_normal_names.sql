-- uses: name_forms
SELECT company, normal_name, count(*) AS notices
FROM layoff_notices JOIN name_forms ON name = company
GROUP BY company, normal_name
