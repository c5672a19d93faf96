-- Billing line ids held by more than one row, and whether those rows are all copies of one line.
WITH counted AS (
    SELECT transaction_id, transaction_line_id, count(*) AS rows
    FROM billing_lines GROUP BY transaction_id, transaction_line_id HAVING count(*) > 1
), distinct_lines AS (
    SELECT transaction_id, transaction_line_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM billing_lines) GROUP BY transaction_id, transaction_line_id
)
SELECT c.transaction_id, c.transaction_line_id, c.rows, d.distinct_rows, d.distinct_rows = 1 AS exact_repeat
FROM counted c JOIN distinct_lines d
  ON c.transaction_id IS NOT DISTINCT FROM d.transaction_id
 AND c.transaction_line_id IS NOT DISTINCT FROM d.transaction_line_id
