-- Numeric ledger pairs with abs(r) > 0.3, strongest first.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), p AS (
SELECT 'line_id' AS column_a, 'quantity' AS column_b, corr(quantity::DOUBLE, line_id::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE line_id IS NOT NULL AND quantity IS NOT NULL
UNION ALL
SELECT 'line_id' AS column_a, 'unit_price' AS column_b, corr(unit_price::DOUBLE, line_id::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE line_id IS NOT NULL AND unit_price IS NOT NULL
UNION ALL
SELECT 'line_id' AS column_a, 'discount' AS column_b, corr(discount::DOUBLE, line_id::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE line_id IS NOT NULL AND discount IS NOT NULL
UNION ALL
SELECT 'line_id' AS column_a, 'amount' AS column_b, corr(amount::DOUBLE, line_id::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE line_id IS NOT NULL AND amount IS NOT NULL
UNION ALL
SELECT 'line_id' AS column_a, 'cost' AS column_b, corr(cost::DOUBLE, line_id::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE line_id IS NOT NULL AND cost IS NOT NULL
UNION ALL
SELECT 'line_id' AS column_a, 'profit' AS column_b, corr(profit::DOUBLE, line_id::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE line_id IS NOT NULL AND profit IS NOT NULL
UNION ALL
SELECT 'quantity' AS column_a, 'unit_price' AS column_b, corr(unit_price::DOUBLE, quantity::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
UNION ALL
SELECT 'quantity' AS column_a, 'discount' AS column_b, corr(discount::DOUBLE, quantity::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE quantity IS NOT NULL AND discount IS NOT NULL
UNION ALL
SELECT 'quantity' AS column_a, 'amount' AS column_b, corr(amount::DOUBLE, quantity::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE quantity IS NOT NULL AND amount IS NOT NULL
UNION ALL
SELECT 'quantity' AS column_a, 'cost' AS column_b, corr(cost::DOUBLE, quantity::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE quantity IS NOT NULL AND cost IS NOT NULL
UNION ALL
SELECT 'quantity' AS column_a, 'profit' AS column_b, corr(profit::DOUBLE, quantity::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE quantity IS NOT NULL AND profit IS NOT NULL
UNION ALL
SELECT 'unit_price' AS column_a, 'discount' AS column_b, corr(discount::DOUBLE, unit_price::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE unit_price IS NOT NULL AND discount IS NOT NULL
UNION ALL
SELECT 'unit_price' AS column_a, 'amount' AS column_b, corr(amount::DOUBLE, unit_price::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE unit_price IS NOT NULL AND amount IS NOT NULL
UNION ALL
SELECT 'unit_price' AS column_a, 'cost' AS column_b, corr(cost::DOUBLE, unit_price::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE unit_price IS NOT NULL AND cost IS NOT NULL
UNION ALL
SELECT 'unit_price' AS column_a, 'profit' AS column_b, corr(profit::DOUBLE, unit_price::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE unit_price IS NOT NULL AND profit IS NOT NULL
UNION ALL
SELECT 'discount' AS column_a, 'amount' AS column_b, corr(amount::DOUBLE, discount::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE discount IS NOT NULL AND amount IS NOT NULL
UNION ALL
SELECT 'discount' AS column_a, 'cost' AS column_b, corr(cost::DOUBLE, discount::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE discount IS NOT NULL AND cost IS NOT NULL
UNION ALL
SELECT 'discount' AS column_a, 'profit' AS column_b, corr(profit::DOUBLE, discount::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE discount IS NOT NULL AND profit IS NOT NULL
UNION ALL
SELECT 'amount' AS column_a, 'cost' AS column_b, corr(cost::DOUBLE, amount::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE amount IS NOT NULL AND cost IS NOT NULL
UNION ALL
SELECT 'amount' AS column_a, 'profit' AS column_b, corr(profit::DOUBLE, amount::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE amount IS NOT NULL AND profit IS NOT NULL
UNION ALL
SELECT 'cost' AS column_a, 'profit' AS column_b, corr(profit::DOUBLE, cost::DOUBLE) AS r, count(*)::BIGINT AS n FROM l WHERE cost IS NOT NULL AND profit IS NOT NULL
)
SELECT row_number() OVER (ORDER BY abs(r) DESC, column_a, column_b)::INT AS rank, column_a, column_b, r,
       CASE WHEN abs(r) > 0.7 THEN 'strong' ELSE 'moderate' END AS strength,
       CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction
FROM p WHERE n >= 2 AND r IS NOT NULL AND NOT isnan(r) AND abs(r) > 0.3
