SELECT customer_id, name, email, city,
       CASE WHEN regexp_full_match(signup_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
         try_cast(regexp_extract(signup_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' ||
                  lpad(regexp_extract(signup_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' ||
                  lpad(regexp_extract(signup_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE)
       END AS signup_date
FROM customers
