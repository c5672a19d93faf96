-- Contract term of each billing line in rounded months and quarters, and whether it exceeds a year.
WITH m AS (
    SELECT *,
           12 * (year(legacy_term_end_date) - year(legacy_term_start_date))
           + month(legacy_term_end_date) - month(legacy_term_start_date)
           + CASE
                 WHEN day(legacy_term_end_date) = day(legacy_term_start_date)
                   OR (legacy_term_end_date = last_day(legacy_term_end_date)
                       AND legacy_term_start_date = last_day(legacy_term_start_date)) THEN 0
                 ELSE (day(legacy_term_end_date) - day(legacy_term_start_date)) / 31.0
             END AS months
    FROM billing_lines
)
SELECT transaction_key, transaction_id, transaction_line_id, legacy_term_start_date, legacy_term_end_date,
       CAST(round(months) AS INTEGER) AS rounded_legacy_terms_months,
       CAST(round(months / 3) AS INTEGER) AS rounded_legacy_terms_quarters,
       CASE WHEN round(months) > 12 THEN 'Yes' ELSE 'No' END AS multi_year
FROM m
