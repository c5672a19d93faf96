-- SaaS-only or mixed accounts with no active paid SaaS entitlement, one row per token.
WITH scope AS (
    SELECT * FROM crm_accounts
    WHERE type <> 'Internal' AND reporting_duplicate = false AND churned = false
),
entitled AS (
    SELECT DISTINCT account_id FROM entitlements
    WHERE status = 'Active'
      AND saas_product_family IS NOT NULL AND saas_product_family <> ''
      AND entitlement_name IS NOT NULL
      AND upper(entitlement_name) NOT LIKE '%FREETRIAL%'
      AND upper(entitlement_name) NOT LIKE '%FREE TRIAL%'
      AND upper(entitlement_name) NOT LIKE '%FREE-TRIAL%'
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
SELECT account_id, account_name, customer_active_products AS customer_active_products, customer_category AS customer_category,
       coalesce(saas_customer_type, '') AS saas_customer_type,
       'Customer Active Product Validation' AS validation_type,
       'Cloud or Hybrid Customer Validation Based On Customer Active Product' AS validation_category,
       'Active Entitlement Missing' AS validation_result,
       'Shouldn''t be a SaaS Customer' AS validation_comment
FROM mix m
WHERE customer_type IN ('SaaS_Only', 'Both_SaaS_OnPrem')
  AND NOT EXISTS (SELECT 1 FROM entitled e WHERE e.account_id = m.account_id)
