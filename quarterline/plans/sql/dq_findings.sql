-- All findings of the five data-quality rules as one table.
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
won AS (
    SELECT DISTINCT account_id FROM crm_opportunities
    WHERE stage_name = '6-Closed Won' AND is_saas
      AND type_classification IN ('SaaS Only', 'Hybrid') AND saas_acv > 0
),
claimed AS (SELECT DISTINCT account_id FROM clusters WHERE claimed),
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
UNION ALL
SELECT account_id, account_name, customer_active_products AS customer_active_products, 'On-Prem' AS customer_category,
       coalesce(saas_customer_type, '') AS saas_customer_type,
       'Customer Active Product Validation' AS validation_type,
       'OnPrem Customer Validation Based On Customer Active Product' AS validation_category,
       'Active Entitlements Present. Should be a SaaS Customer' AS validation_result,
       'Should be a SaaS Customer' AS validation_comment
FROM mix m
WHERE customer_type = 'OnPrem_Only'
  AND EXISTS (SELECT 1 FROM claimed c WHERE c.account_id = m.account_id)
  AND EXISTS (SELECT 1 FROM entitled e WHERE e.account_id = m.account_id)
UNION ALL
SELECT account_id, name AS account_name, '' AS customer_active_products, 'Blank' AS customer_category,
       coalesce(saas_customer_type, '') AS saas_customer_type,
       'Customer Active Product Validation' AS validation_type,
       'Empty Customer Validation Based On Customer Active Product' AS validation_category,
       'Active Entitlements Present. Should be a SaaS Customer' AS validation_result,
       'Should be a SaaS Customer' AS validation_comment
FROM scope s
WHERE (customer_active_products IS NULL OR trim(customer_active_products) = '')
  AND EXISTS (SELECT 1 FROM entitled e WHERE e.account_id = s.account_id)
UNION ALL
SELECT account_id, name AS account_name, coalesce(customer_active_products, '') AS customer_active_products, 'Blank' AS customer_category,
       coalesce(saas_customer_type, '') AS saas_customer_type,
       'SaaS-Customer-Type Validation' AS validation_type,
       'Paid SaaS-Customer-Type Validation' AS validation_category,
       'Closed Opportunity with Positive Sales SaaS ACV Missing' AS validation_result,
       'SaaS Customer Type Field is incorrectly populated' AS validation_comment
FROM scope s
WHERE saas_customer_type = 'Paid'
  AND NOT EXISTS (SELECT 1 FROM won w WHERE w.account_id = s.account_id)
UNION ALL
SELECT account_id, name AS account_name, coalesce(customer_active_products, '') AS customer_active_products, 'Blank' AS customer_category,
       coalesce(saas_customer_type, '') AS saas_customer_type,
       'SaaS-Customer-Type Validation' AS validation_type,
       'Blank/Empty SaaS-Customer-Type Validation' AS validation_category,
       'Closed Opportunity with Positive Sales SaaS ACV Present' AS validation_result,
       'SaaS Customer Type Field is incorrectly populated' AS validation_comment
FROM scope s
WHERE (saas_customer_type IS NULL OR saas_customer_type <> 'Paid')
  AND EXISTS (SELECT 1 FROM won w WHERE w.account_id = s.account_id)
