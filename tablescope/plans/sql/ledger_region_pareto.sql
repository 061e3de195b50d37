-- Regions making up 80% of ledger revenue: running total and share.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), t AS (SELECT region_name AS segment, sum(amount) AS total FROM l WHERE region_name IS NOT NULL AND amount IS NOT NULL GROUP BY 1),
r AS (SELECT segment, total, row_number() OVER (ORDER BY total DESC, segment)::INT AS rank,
             sum(total) OVER (ORDER BY total DESC, segment ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_total,
             sum(total) OVER () AS grand, count(*) OVER () AS n_segments FROM t),
c AS (SELECT *, 100.0 * cum_total / grand AS cum_pct, 100.0 * cum_total / grand <= 80 AS within_80 FROM r WHERE grand > 0)
SELECT segment, total, rank, cum_total, cum_pct, within_80, count_if(within_80) OVER ()::BIGINT AS n_within_80,
       count_if(within_80) OVER () / n_segments < 0.3 AS high_concentration FROM c
