-- CRM accounts the quality rules apply to: not internal, not a reporting duplicate, not churned.
SELECT account_id, name AS account_name, created_date, last_modified_date, type,
       reporting_duplicate, churned, customer_active_products, saas_customer_type
FROM crm_accounts
WHERE type <> 'Internal' AND reporting_duplicate = false AND churned = false
