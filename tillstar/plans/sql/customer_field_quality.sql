WITH parsed AS (SELECT *,
       CASE WHEN regexp_full_match(signup_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
         try_cast(regexp_extract(signup_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' ||
                  lpad(regexp_extract(signup_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' ||
                  lpad(regexp_extract(signup_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE)
       END AS d FROM customers)
SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL OR name = '') AS nulls,
       count(*) FILTER (WHERE regexp_matches(name, '^\s|\s$')) AS padded, 0 AS invalid FROM parsed
UNION ALL SELECT 'email', count(*) FILTER (WHERE email IS NULL OR email = ''),
       count(*) FILTER (WHERE regexp_matches(email, '^\s|\s$')),
       count(*) FILTER (WHERE email IS NOT NULL AND (NOT regexp_full_match(trim(email), '[^@]+@[^@]+') OR contains(trim(email), ' ')))
FROM parsed
UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL OR city = ''),
       count(*) FILTER (WHERE regexp_matches(city, '^\s|\s$')), 0 FROM parsed
UNION ALL SELECT 'signup_date', count(*) FILTER (WHERE signup_date IS NULL OR signup_date = ''),
       count(*) FILTER (WHERE regexp_matches(signup_date, '^\s|\s$')),
       count(*) FILTER (WHERE signup_date IS NOT NULL AND signup_date <> '' AND d IS NULL) FROM parsed
