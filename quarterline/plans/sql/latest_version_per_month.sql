-- The last loaded version of each opportunity in each month from 2019-08 to 2026-12.
WITH versions AS (
    SELECT s.* REPLACE (
               timezone('America/Los_Angeles', s.created_date AT TIME ZONE 'UTC') AS created_date,
               timezone('America/Los_Angeles', s.last_modified_date AT TIME ZONE 'UTC') AS last_modified_date,
               timezone('America/Los_Angeles', s.system_modstamp AT TIME ZONE 'UTC') AS system_modstamp),
           h.id AS opportunity_id,
           CAST(s.load_date AS DATE) AS load_day,
           CAST(s.dv_hard_deleted_date AS DATE) AS dv_hard_deleted_day
    FROM opportunity_sat s LEFT JOIN opportunity_hub h ON s.opportunity_hashkey = h.opportunity_hashkey
    WHERE CAST(s.load_date AS DATE) <= DATE '2026-12-31'
), satellite_versions AS (
    SELECT *,
           CASE WHEN load_day BETWEEN DATE '2019-08-01' AND DATE '2026-12-31' THEN last_day(load_day) END
               AS load_month_end,
           CAST(created_date AS DATE) AS created_day,
           last_day(CAST(created_date AS DATE)) AS created_month_end,
           CASE WHEN dv_hard_deleted_day = DATE '9999-12-31' THEN dv_hard_deleted_day
                WHEN dv_hard_deleted_day BETWEEN DATE '2019-08-01' AND DATE '2026-12-31'
                    THEN last_day(dv_hard_deleted_day) END AS deleted_month_end
    FROM versions
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY opportunity_hashkey, load_month_end
        ORDER BY load_date DESC, system_modstamp DESC NULLS LAST, last_modified_date DESC NULLS LAST,
                 -- rows equal on the three keys: the greatest by the other columns, NULL lowest
                 opportunity_id DESC NULLS LAST,
                 load_day DESC NULLS LAST,
                 created_date DESC NULLS LAST,
                 created_day DESC NULLS LAST,
                 created_month_end DESC NULLS LAST,
                 dv_hard_deleted_day DESC NULLS LAST,
                 deleted_month_end DESC NULLS LAST,
                 close_date DESC NULLS LAST,
                 name DESC NULLS LAST,
                 sourced_by DESC NULLS LAST,
                 stage_name DESC NULLS LAST,
                 type DESC NULLS LAST,
                 lead_source DESC NULLS LAST,
                 influenced_by DESC NULLS LAST,
                 account_id DESC NULLS LAST,
                 owner_id DESC NULLS LAST,
                 forecast_sales_acv DESC NULLS LAST,
                 influenced_value_customer_success DESC NULLS LAST,
                 influenced_value_marketing DESC NULLS LAST,
                 influenced_value_partner DESC NULLS LAST,
                 influenced_value_sdr DESC NULLS LAST,
                 is_deleted DESC NULLS LAST,
                 dv_hard_deleted DESC NULLS LAST) AS rn
    FROM satellite_versions WHERE load_month_end IS NOT NULL
) WHERE rn = 1
