-- Per account, its active paid SaaS entitlements listed in id order.
SELECT account_id,
       string_agg(entitlement_name || chr(10), '' ORDER BY entitlement_id) AS entitlement_names,
       string_agg(saas_product_family || chr(10), '' ORDER BY entitlement_id) AS saas_product_families,
       min(created_date) AS created_date,
       max(last_modified_date) AS last_modified_date,
       count(*) AS entitlements
FROM entitlements
WHERE status = 'Active'
  AND saas_product_family IS NOT NULL AND saas_product_family <> ''
  AND entitlement_name IS NOT NULL
  AND upper(entitlement_name) NOT LIKE '%FREETRIAL%'
  AND upper(entitlement_name) NOT LIKE '%FREE TRIAL%'
  AND upper(entitlement_name) NOT LIKE '%FREE-TRIAL%'
GROUP BY account_id
