-- Product tokens tagged with the account's mix: SaaS only, on-premises only, or both.
WITH scope AS (
    SELECT * FROM crm_accounts
    WHERE type <> 'Internal' AND reporting_duplicate = false AND churned = false
),
tokens AS (
    SELECT account_id, name AS account_name, customer_active_products, saas_customer_type,
           unnest(string_split(customer_active_products, ';')) AS token
    FROM scope
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY token) AS INTEGER) AS token_rank,
           CAST(count(*) OVER (PARTITION BY account_id) AS INTEGER) AS token_count
    FROM tokens
), kept AS (
    SELECT *, CASE WHEN token = 'On-Prem' THEN 'On-Prem' ELSE 'SaaS' END AS customer_category
    FROM ranked WHERE token NOT LIKE '%FreeTrial%'
),
mix AS (
    SELECT *,
           CASE WHEN bool_and(customer_category = 'SaaS') OVER w THEN 'SaaS_Only'
                WHEN bool_and(customer_category = 'On-Prem') OVER w THEN 'OnPrem_Only'
                ELSE 'Both_SaaS_OnPrem' END AS customer_type
    FROM kept WINDOW w AS (PARTITION BY account_id)
)
SELECT * FROM mix
