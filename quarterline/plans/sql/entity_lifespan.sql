-- Per opportunity: creation month and earliest deletion date and month (range 2019-08-01 to 2026-12-31).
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
SELECT opportunity_hashkey, any_value(opportunity_id) AS opportunity_id,
       CAST(min(created_date) AS DATE) AS created_day,
       last_day(CAST(min(created_date) AS DATE)) AS created_month_end,
       min(dv_hard_deleted_day) AS dv_hard_deleted_date,
       min(deleted_month_end) AS deleted_month_end
FROM satellite_versions GROUP BY opportunity_hashkey
