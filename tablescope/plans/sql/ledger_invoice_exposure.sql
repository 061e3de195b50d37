WITH lines AS (
  SELECT DISTINCT ON (line_id) lower(trim(customer_name)) AS customer, invoice_no, order_date, CAST(due_date AS DATE) AS due, amount
  FROM ledger_lines WHERE customer_name IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)),
invoices AS (
  SELECT customer, invoice_no, min(order_date) AS placed_at, max(due) AS due_date, sum(amount) AS own_total
  FROM lines GROUP BY ALL HAVING max(due) IS NOT NULL),
others AS (
  SELECT a.customer, a.invoice_no, count(*) AS n, sum(b.own_total) AS total
  FROM invoices a JOIN invoices b ON a.customer = b.customer AND a.invoice_no <> b.invoice_no
   AND b.placed_at <= a.placed_at AND a.placed_at < b.due_date + INTERVAL 1 DAY
  GROUP BY ALL)
SELECT i.*, coalesce(o.n, 0) AS n_open, coalesce(o.total, 0) AS open_total, coalesce(o.total, 0) + i.own_total AS exposure
FROM invoices i LEFT JOIN others o USING (customer, invoice_no)
