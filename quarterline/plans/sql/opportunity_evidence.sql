-- Per account, its won SaaS opportunities of positive SaaS value, names in id order.
SELECT account_id,
       coalesce(string_agg(opportunity_name || chr(10), '' ORDER BY opportunity_id), '') AS opportunity_names,
       min(created_date) AS created_date,
       max(last_modified_date) AS last_modified_date,
       sum(saas_acv) AS saas_acv,
       count(*) AS opportunities
FROM crm_opportunities
WHERE stage_name = '6-Closed Won' AND is_saas
  AND type_classification IN ('SaaS Only', 'Hybrid')
  AND saas_acv > 0
GROUP BY account_id
