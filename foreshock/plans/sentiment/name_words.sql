SELECT ticker, unnest(regexp_extract_all(lower(coalesce(company_name, ticker)), '[^\t-\r\x85\pZ]+')) AS word
FROM companies
