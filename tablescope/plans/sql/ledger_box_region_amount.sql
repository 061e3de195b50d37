-- Box plot figures of amount per region.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), s AS (SELECT region_name AS g, count(*) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS q3
        FROM l WHERE region_name IS NOT NULL AND amount IS NOT NULL GROUP BY 1)
SELECT s.g AS group_value, s.n::BIGINT AS n, q1, median, q3,
       min(amount) FILTER (WHERE amount >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(amount) FILTER (WHERE amount <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count_if(amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM s JOIN l ON l.region_name = s.g WHERE l.amount IS NOT NULL GROUP BY s.g, s.n, q1, median, q3
