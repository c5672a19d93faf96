-- In-scope accounts with no product list that have an active paid SaaS entitlement.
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
)
SELECT account_id, name AS account_name, '' AS customer_active_products, 'Blank' AS customer_category,
       coalesce(saas_customer_type, '') AS saas_customer_type,
       'Customer Active Product Validation' AS validation_type,
       'Empty Customer Validation Based On Customer Active Product' AS validation_category,
       'Active Entitlements Present. Should be a SaaS Customer' AS validation_result,
       'Should be a SaaS Customer' AS validation_comment
FROM scope s
WHERE (customer_active_products IS NULL OR trim(customer_active_products) = '')
  AND EXISTS (SELECT 1 FROM entitled e WHERE e.account_id = s.account_id)
