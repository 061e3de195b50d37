WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, lower(trim(customer_name)) AS customer, product_line, order_date,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, is_return
  FROM ledger_lines),
matched AS (
  SELECT r.line_id, max({'at': p.order_date, 'id': p.line_id}) AS best
  FROM lines r JOIN lines p ON p.customer = r.customer AND p.product_line = r.product_line AND p.order_date < r.order_date
  WHERE r.is_return AND NOT p.is_return GROUP BY r.line_id)
SELECT r.line_id, r.order_date, p.line_id AS purchase_id, p.order_date AS purchased_at, p.amount AS purchase_amount,
       date_diff('day', p.order_date, r.order_date) AS days_kept
FROM lines r LEFT JOIN matched m ON m.line_id = r.line_id LEFT JOIN lines p ON p.line_id = m.best.id
WHERE r.is_return
