-- How to fill each ledger column with gaps.
WITH m AS (
SELECT 'line_id' AS column_name, 1 AS position, 'numeric'::VARCHAR AS type_class, count_if(line_id IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'invoice_no' AS column_name, 2 AS position, 'string'::VARCHAR AS type_class, count_if(invoice_no IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'order_date' AS column_name, 3 AS position, 'timestamp'::VARCHAR AS type_class, count_if(order_date IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'due_date' AS column_name, 4 AS position, 'string'::VARCHAR AS type_class, count_if(due_date IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'customer_name' AS column_name, 5 AS position, 'string'::VARCHAR AS type_class, count_if(customer_name IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'region_name' AS column_name, 6 AS position, 'string'::VARCHAR AS type_class, count_if(region_name IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'product_line' AS column_name, 7 AS position, 'string'::VARCHAR AS type_class, count_if(product_line IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'channel' AS column_name, 8 AS position, 'string'::VARCHAR AS type_class, count_if(channel IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'sales_rep' AS column_name, 9 AS position, 'string'::VARCHAR AS type_class, count_if(sales_rep IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'quantity' AS column_name, 10 AS position, 'numeric'::VARCHAR AS type_class, count_if(quantity IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'unit_price' AS column_name, 11 AS position, 'numeric'::VARCHAR AS type_class, count_if(unit_price IS NULL OR isnan(unit_price))::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'discount' AS column_name, 12 AS position, 'numeric'::VARCHAR AS type_class, count_if(discount IS NULL OR isnan(discount))::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'amount' AS column_name, 13 AS position, 'numeric'::VARCHAR AS type_class, count_if(amount IS NULL OR isnan(amount))::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'cost' AS column_name, 14 AS position, 'numeric'::VARCHAR AS type_class, count_if(cost IS NULL OR isnan(cost))::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'profit' AS column_name, 15 AS position, 'numeric'::VARCHAR AS type_class, count_if(profit IS NULL OR isnan(profit))::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'currency' AS column_name, 16 AS position, 'string'::VARCHAR AS type_class, count_if(currency IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'status' AS column_name, 17 AS position, 'string'::VARCHAR AS type_class, count_if(status IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'is_return' AS column_name, 18 AS position, NULL::VARCHAR AS type_class, count_if(is_return IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'notes' AS column_name, 19 AS position, 'string'::VARCHAR AS type_class, count_if(notes IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
UNION ALL
SELECT 'loaded_at' AS column_name, 20 AS position, 'timestamp'::VARCHAR AS type_class, count_if(loaded_at IS NULL)::BIGINT AS missing_count, count(*) AS n_rows FROM ledger_lines
)
SELECT column_name, missing_count, 100.0 * missing_count / n_rows AS missing_pct,
       CASE WHEN 100.0 * missing_count / n_rows > 50 THEN 'drop' WHEN type_class = 'numeric' THEN 'mean_or_median'
            WHEN type_class = 'string' THEN 'mode' WHEN type_class = 'timestamp' THEN 'forward_or_backward_fill' ELSE 'investigate' END AS advice
FROM m WHERE missing_count > 0
