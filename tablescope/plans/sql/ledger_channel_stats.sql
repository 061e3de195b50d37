-- Count, mean and std of revenue per channel, with best and worst.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), t AS (SELECT channel AS segment, count(amount)::BIGINT AS n, coalesce(avg(amount), 0) AS mean, coalesce(stddev_samp(amount), 0) AS std FROM l WHERE channel IS NOT NULL GROUP BY 1)
SELECT segment, n, mean, std, count(*) OVER ()::BIGINT AS n_segments,
       segment = (SELECT segment FROM t ORDER BY mean DESC, segment LIMIT 1) AS is_best,
       segment = (SELECT segment FROM t ORDER BY mean, segment LIMIT 1) AS is_worst FROM t
