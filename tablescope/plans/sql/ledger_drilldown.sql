-- Every combination of region, product line, channel and month, with all subtotals.
WITH lines AS (
  SELECT DISTINCT line_id, invoice_no, CASE WHEN NOT isnan(amount) THEN amount END AS amount,
    coalesce(region_name, 'Missing') AS r, coalesce(product_line, 'Missing') AS p,
    coalesce(channel, 'Missing') AS c, coalesce(strftime(order_date, '%Y-%m'), 'Missing') AS m
  FROM ledger_lines
)
SELECT coalesce(r, 'All') AS region_name, coalesce(p, 'All') AS product_line, coalesce(c, 'All') AS channel,
  coalesce(m, 'All') AS month, coalesce(sum(amount), 0) AS total, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices
FROM lines GROUP BY CUBE (r, p, c, m)
