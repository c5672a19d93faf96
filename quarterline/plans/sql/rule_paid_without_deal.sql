-- Accounts in scope typed exactly 'Paid' with no won SaaS opportunity of positive value.
SELECT a.account_id, a.name AS account_name,
       coalesce(a.customer_active_products, '') AS customer_active_products,
       'Blank' AS customer_category,
       coalesce(a.saas_customer_type, '') AS saas_customer_type,
       'SaaS-Customer-Type Validation' AS validation_type,
       'Paid SaaS-Customer-Type Validation' AS validation_category,
       'Closed Opportunity with Positive Sales SaaS ACV Missing' AS validation_result,
       'SaaS Customer Type Field is incorrectly populated' AS validation_comment
FROM crm_accounts a
WHERE a.type <> 'Internal' AND a.reporting_duplicate = false AND a.churned = false
  AND a.saas_customer_type = 'Paid'
  AND NOT EXISTS (
      SELECT 1 FROM crm_opportunities o
      WHERE o.account_id = a.account_id
        AND o.stage_name = '6-Closed Won' AND o.is_saas
        AND o.type_classification IN ('SaaS Only', 'Hybrid') AND o.saas_acv > 0)
