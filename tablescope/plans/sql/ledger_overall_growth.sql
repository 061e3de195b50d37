-- Revenue growth from the first to the last month.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), mth AS (SELECT date_trunc('month', order_date)::DATE AS period, sum(amount) AS total, count(*) AS n FROM l
             WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1)
, s AS (SELECT count(*) AS months, min(period) AS fp, arg_min(total, period) AS ft, max(period) AS lp, arg_max(total, period) AS lt FROM mth),
g AS (SELECT *, CASE WHEN months < 2 THEN NULL WHEN ft = 0 THEN 0.0 ELSE 100.0 * (lt - ft) / ft END AS growth FROM s)
SELECT CASE WHEN months >= 2 THEN 'ok' ELSE 'insufficient_data' END AS status,
       CASE WHEN months >= 2 THEN fp END AS first_period, CASE WHEN months >= 2 THEN ft END AS first_total,
       CASE WHEN months >= 2 THEN lp END AS last_period, CASE WHEN months >= 2 THEN lt END AS last_total, growth AS growth_pct,
       CASE WHEN growth IS NULL THEN NULL WHEN growth > 10 THEN 'growth' WHEN growth < -10 THEN 'decline' ELSE 'stable' END AS trend FROM g
