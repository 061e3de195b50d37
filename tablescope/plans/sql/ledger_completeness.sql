-- Completeness panel of the first five ledger columns.
WITH s AS (SELECT count(*) AS n_rows, count_if(line_id IS NULL) + count_if(invoice_no IS NULL) + count_if(order_date IS NULL) + count_if(due_date IS NULL) + count_if(customer_name IS NULL) + count_if(region_name IS NULL) + count_if(product_line IS NULL) + count_if(channel IS NULL) + count_if(sales_rep IS NULL) + count_if(quantity IS NULL) + count_if(unit_price IS NULL OR isnan(unit_price)) + count_if(discount IS NULL OR isnan(discount)) + count_if(amount IS NULL OR isnan(amount)) + count_if(cost IS NULL OR isnan(cost)) + count_if(profit IS NULL OR isnan(profit)) + count_if(currency IS NULL) + count_if(status IS NULL) + count_if(is_return IS NULL) + count_if(notes IS NULL) + count_if(loaded_at IS NULL) AS missing_cells, count(line_id) AS c0, count(invoice_no) AS c1, count(order_date) AS c2, count(due_date) AS c3, count(customer_name) AS c4 FROM ledger_lines)
SELECT 'line_id' AS column_name, 1 AS position, c0::BIGINT AS non_null, n_rows::BIGINT AS n_rows, 20 AS n_columns, 7 AS n_numeric, missing_cells::BIGINT AS missing_cells FROM s
UNION ALL
SELECT 'invoice_no' AS column_name, 2 AS position, c1::BIGINT AS non_null, n_rows::BIGINT AS n_rows, 20 AS n_columns, 7 AS n_numeric, missing_cells::BIGINT AS missing_cells FROM s
UNION ALL
SELECT 'order_date' AS column_name, 3 AS position, c2::BIGINT AS non_null, n_rows::BIGINT AS n_rows, 20 AS n_columns, 7 AS n_numeric, missing_cells::BIGINT AS missing_cells FROM s
UNION ALL
SELECT 'due_date' AS column_name, 4 AS position, c3::BIGINT AS non_null, n_rows::BIGINT AS n_rows, 20 AS n_columns, 7 AS n_numeric, missing_cells::BIGINT AS missing_cells FROM s
UNION ALL
SELECT 'customer_name' AS column_name, 5 AS position, c4::BIGINT AS non_null, n_rows::BIGINT AS n_rows, 20 AS n_columns, 7 AS n_numeric, missing_cells::BIGINT AS missing_cells FROM s
