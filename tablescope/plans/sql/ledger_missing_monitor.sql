-- Rows seen and missing cells per ledger column.
SELECT 'line_id' AS column_name, count(*)::BIGINT AS n_rows, count_if(line_id IS NULL)::BIGINT AS missing_count, 100.0 * count_if(line_id IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'invoice_no' AS column_name, count(*)::BIGINT AS n_rows, count_if(invoice_no IS NULL)::BIGINT AS missing_count, 100.0 * count_if(invoice_no IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'order_date' AS column_name, count(*)::BIGINT AS n_rows, count_if(order_date IS NULL)::BIGINT AS missing_count, 100.0 * count_if(order_date IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'due_date' AS column_name, count(*)::BIGINT AS n_rows, count_if(due_date IS NULL)::BIGINT AS missing_count, 100.0 * count_if(due_date IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'customer_name' AS column_name, count(*)::BIGINT AS n_rows, count_if(customer_name IS NULL)::BIGINT AS missing_count, 100.0 * count_if(customer_name IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'region_name' AS column_name, count(*)::BIGINT AS n_rows, count_if(region_name IS NULL)::BIGINT AS missing_count, 100.0 * count_if(region_name IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'product_line' AS column_name, count(*)::BIGINT AS n_rows, count_if(product_line IS NULL)::BIGINT AS missing_count, 100.0 * count_if(product_line IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'channel' AS column_name, count(*)::BIGINT AS n_rows, count_if(channel IS NULL)::BIGINT AS missing_count, 100.0 * count_if(channel IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'sales_rep' AS column_name, count(*)::BIGINT AS n_rows, count_if(sales_rep IS NULL)::BIGINT AS missing_count, 100.0 * count_if(sales_rep IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'quantity' AS column_name, count(*)::BIGINT AS n_rows, count_if(quantity IS NULL)::BIGINT AS missing_count, 100.0 * count_if(quantity IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'unit_price' AS column_name, count(*)::BIGINT AS n_rows, count_if(unit_price IS NULL OR isnan(unit_price))::BIGINT AS missing_count, 100.0 * count_if(unit_price IS NULL OR isnan(unit_price)) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'discount' AS column_name, count(*)::BIGINT AS n_rows, count_if(discount IS NULL OR isnan(discount))::BIGINT AS missing_count, 100.0 * count_if(discount IS NULL OR isnan(discount)) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'amount' AS column_name, count(*)::BIGINT AS n_rows, count_if(amount IS NULL OR isnan(amount))::BIGINT AS missing_count, 100.0 * count_if(amount IS NULL OR isnan(amount)) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'cost' AS column_name, count(*)::BIGINT AS n_rows, count_if(cost IS NULL OR isnan(cost))::BIGINT AS missing_count, 100.0 * count_if(cost IS NULL OR isnan(cost)) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'profit' AS column_name, count(*)::BIGINT AS n_rows, count_if(profit IS NULL OR isnan(profit))::BIGINT AS missing_count, 100.0 * count_if(profit IS NULL OR isnan(profit)) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'currency' AS column_name, count(*)::BIGINT AS n_rows, count_if(currency IS NULL)::BIGINT AS missing_count, 100.0 * count_if(currency IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'status' AS column_name, count(*)::BIGINT AS n_rows, count_if(status IS NULL)::BIGINT AS missing_count, 100.0 * count_if(status IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'is_return' AS column_name, count(*)::BIGINT AS n_rows, count_if(is_return IS NULL)::BIGINT AS missing_count, 100.0 * count_if(is_return IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'notes' AS column_name, count(*)::BIGINT AS n_rows, count_if(notes IS NULL)::BIGINT AS missing_count, 100.0 * count_if(notes IS NULL) / count(*) AS missing_pct FROM ledger_lines
UNION ALL
SELECT 'loaded_at' AS column_name, count(*)::BIGINT AS n_rows, count_if(loaded_at IS NULL)::BIGINT AS missing_count, 100.0 * count_if(loaded_at IS NULL) / count(*) AS missing_pct FROM ledger_lines
