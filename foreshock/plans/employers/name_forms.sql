-- Every employer and company name with its normal form, and that form with its words sorted.
WITH pieces AS (
    SELECT name, regexp_extract_all(lower(split_part(name, ',', 1)), '[\pL\pN_]+|[^\pL\pN_]+') AS parts
    FROM (SELECT company AS name FROM layoff_notices UNION SELECT company_name FROM companies)
    WHERE name IS NOT NULL
),
stripped AS (
    SELECT name, array_to_string(list_filter(parts, lambda part, i: NOT (
               part IN ('inc', 'llc', 'corp', 'ltd', 'co', 'plc', 'group', 'holdings', 'international', 'services',
                        'technologies', 'solutions', 'enterprises', 'systems', 'partners', 'capital', 'management')
               OR (part = '.' AND i BETWEEN 2 AND len(parts) - 1
                   AND parts[i - 1] IN ('inc', 'llc', 'corp', 'ltd', 'co', 'plc')))), '') AS bare
    FROM pieces
)
SELECT name, trim(regexp_replace(coalesce(bare, ''), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS normal_name,
       array_to_string(list_sort(string_split(normal_name, ' ')), ' ') AS form
FROM stripped
