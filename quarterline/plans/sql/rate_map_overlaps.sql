-- Pairs of bundle rate periods for one item name whose closed date ranges share a day.
SELECT a.full_name, a.bundle_hashkey AS bundle_hashkey_a, b.bundle_hashkey AS bundle_hashkey_b,
       greatest(a.start_date, b.start_date) AS overlap_start,
       least(a.end_date, b.end_date) AS overlap_end
FROM bundle_rates a JOIN bundle_rates b
  ON a.full_name = b.full_name AND a.bundle_hashkey < b.bundle_hashkey
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
