-- Per account, its claimed cluster with the smallest id and the number of claimed clusters.
SELECT account_id, cluster_id, cluster_name, software_version, endpoint, n AS claimed_clusters
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY cluster_id) AS rn,
           count(*) OVER (PARTITION BY account_id) AS n
    FROM clusters
    WHERE claimed
)
WHERE rn = 1
