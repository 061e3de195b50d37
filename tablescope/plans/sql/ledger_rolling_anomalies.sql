-- Months whose revenue departs from the trailing three-month mean.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), mth AS (SELECT date_trunc('month', order_date)::DATE AS period, sum(amount) AS total, count(*) AS n FROM l
             WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1)
, r AS (SELECT period, total, CASE WHEN count(*) OVER w = 3 THEN avg(total) OVER w END AS rolling_mean FROM mth
        WINDOW w AS (ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, abs(total - rolling_mean) AS deviation FROM r),
t AS (SELECT *, 2 * stddev_samp(deviation) OVER () AS threshold, count(*) OVER () AS months FROM d)
SELECT period, total, rolling_mean, deviation, threshold, coalesce(deviation > threshold, false) AS is_anomaly FROM t WHERE months >= 13
