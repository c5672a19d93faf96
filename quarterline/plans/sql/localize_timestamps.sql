-- Satellite rows with creation and modification times moved from UTC to US Pacific wall-clock time.
SELECT * REPLACE (
    timezone('America/Los_Angeles', created_date AT TIME ZONE 'UTC') AS created_date,
    timezone('America/Los_Angeles', last_modified_date AT TIME ZONE 'UTC') AS last_modified_date,
    timezone('America/Los_Angeles', system_modstamp AT TIME ZONE 'UTC') AS system_modstamp)
FROM opportunity_sat
