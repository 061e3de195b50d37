-- Five sales reps with the smallest profit, smallest first.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
)
SELECT row_number() OVER (ORDER BY total, group_value)::INT AS rank, group_value, total
FROM (SELECT sales_rep AS group_value, coalesce(sum(profit), 0) AS total FROM l WHERE sales_rep IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 5
