WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, loaded_at, customer_name, order_date, region_name, sales_rep, lower(trim(customer_name)) AS customer FROM ledger_lines)
SELECT line_id, loaded_at, customer_name,
  coalesce(order_date, last_value(order_date IGNORE NULLS) OVER before, first_value(order_date IGNORE NULLS) OVER after) AS order_date,
  CASE WHEN customer IS NULL THEN region_name ELSE
    coalesce(region_name, last_value(region_name IGNORE NULLS) OVER own_before, first_value(region_name IGNORE NULLS) OVER own_after) END AS region_name,
  CASE WHEN customer IS NULL THEN sales_rep ELSE
    coalesce(sales_rep, last_value(sales_rep IGNORE NULLS) OVER own_before, first_value(sales_rep IGNORE NULLS) OVER own_after) END AS sales_rep
FROM lines
WINDOW before AS (ORDER BY loaded_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  after AS (ORDER BY loaded_at, line_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
  own_before AS (PARTITION BY customer ORDER BY loaded_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  own_after AS (PARTITION BY customer ORDER BY loaded_at, line_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
