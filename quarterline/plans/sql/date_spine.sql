-- Every day from the earlier of 2010-08-02 and the first data date to the later of 2099-07-31 and the last.
WITH bounds AS (
    SELECT least(DATE '2010-08-02',
                 coalesce((SELECT min(trandate) FROM billing_headers), DATE '2010-08-02'),
                 coalesce((SELECT CAST(min(load_date) AS DATE) FROM opportunity_sat), DATE '2010-08-02')) AS lo,
           greatest(DATE '2099-07-31',
                    coalesce((SELECT max(trandate) FROM billing_headers), DATE '2099-07-31'),
                    coalesce((SELECT CAST(max(load_date) AS DATE) FROM opportunity_sat), DATE '2099-07-31')) AS hi
)
SELECT CAST(d AS DATE) AS date,
       CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key
FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
