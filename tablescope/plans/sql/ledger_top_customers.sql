-- Top five customers by revenue with their joint total and share.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), t AS (SELECT customer_name, coalesce(sum(amount), 0) AS total FROM l WHERE customer_name IS NOT NULL GROUP BY 1 ORDER BY total DESC, customer_name LIMIT 5)
SELECT row_number() OVER (ORDER BY total DESC, customer_name)::INT AS rank, customer_name, total, sum(total) OVER () AS top_total,
       100.0 * sum(total) OVER () / nullif((SELECT sum(amount) FROM l), 0) AS share_pct FROM t
