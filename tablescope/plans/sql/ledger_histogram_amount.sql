-- Amount histogram in 20 equal-width bins per channel.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), r AS (SELECT min(amount) AS lo, max(amount) AS hi, (max(amount) - min(amount)) / 20 AS w FROM l)
SELECT channel AS color, b::INT AS bin, lo + b * w AS bin_start, lo + b * w + w AS bin_end, count(*)::BIGINT AS n
FROM (SELECT channel, lo, w, CASE WHEN w = 0 THEN 0 ELSE least(floor((amount - lo) / w), 19) END AS b FROM l, r WHERE amount IS NOT NULL AND channel IS NOT NULL)
GROUP BY channel, b, lo, w
