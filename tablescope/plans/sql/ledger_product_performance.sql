-- Revenue per product line, ranked, with segment count and grand total.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), t AS (SELECT product_line AS segment, sum(amount) AS total, avg(amount) AS mean, count(*) AS n FROM l WHERE product_line IS NOT NULL AND amount IS NOT NULL GROUP BY 1)
SELECT segment, total, mean, n::BIGINT AS n, row_number() OVER (ORDER BY total DESC, segment)::INT AS rank,
       count(*) OVER ()::BIGINT AS n_segments, sum(total) OVER () AS grand_total FROM t
