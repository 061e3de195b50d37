-- Rows, columns, revenue total and missing cells of the ledger.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
)
SELECT count(*)::BIGINT AS n_rows, 20 AS n_columns, 7 AS n_numeric, 10 AS n_string, 'amount' AS revenue_column, (SELECT sum(amount) FROM l) AS revenue_total,
       (count_if(line_id IS NULL) + count_if(invoice_no IS NULL) + count_if(order_date IS NULL) + count_if(due_date IS NULL) + count_if(customer_name IS NULL) + count_if(region_name IS NULL) + count_if(product_line IS NULL) + count_if(channel IS NULL) + count_if(sales_rep IS NULL) + count_if(quantity IS NULL) + count_if(unit_price IS NULL OR isnan(unit_price)) + count_if(discount IS NULL OR isnan(discount)) + count_if(amount IS NULL OR isnan(amount)) + count_if(cost IS NULL OR isnan(cost)) + count_if(profit IS NULL OR isnan(profit)) + count_if(currency IS NULL) + count_if(status IS NULL) + count_if(is_return IS NULL) + count_if(notes IS NULL) + count_if(loaded_at IS NULL))::BIGINT AS missing_cells FROM ledger_lines
