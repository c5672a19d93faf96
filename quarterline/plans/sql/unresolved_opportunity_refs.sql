-- Billing headers whose opportunity reference is set but leads to no known opportunity.
WITH resolved AS (
    SELECT h.transaction_key, h.tranid, h.transaction_type, h.trandate,
           h.crm_opportunity AS trans_crm_opportunity,
           CASE WHEN length(trim(h.crm_opportunity)) = 15 THEN o.opportunity_id ELSE h.crm_opportunity END
               AS opportunity_id
    FROM billing_headers h
    LEFT JOIN crm_opportunities o
      ON length(trim(h.crm_opportunity)) = 15 AND left(o.opportunity_id, 15) = h.crm_opportunity
)
SELECT * FROM resolved r
WHERE r.trans_crm_opportunity IS NOT NULL AND r.trans_crm_opportunity <> ''
  AND (r.opportunity_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM crm_opportunities o WHERE o.opportunity_id = r.opportunity_id))
