-- Opportunity references on billing headers, 15-character ones widened to the full 18-character ids.
SELECT h.transaction_key, h.crm_opportunity AS trans_crm_opportunity,
       CASE WHEN length(trim(h.crm_opportunity)) = 15 THEN o.opportunity_id ELSE h.crm_opportunity END
           AS opportunity_id
FROM billing_headers h
LEFT JOIN crm_opportunities o
  ON length(trim(h.crm_opportunity)) = 15 AND left(o.opportunity_id, 15) = h.crm_opportunity
