-- Size, type classes, missing cells and whole-row duplicates of the ledger.
WITH s AS (
  SELECT count(*) AS n_rows, count_if(line_id IS NULL) + count_if(invoice_no IS NULL) + count_if(order_date IS NULL) + count_if(due_date IS NULL) + count_if(customer_name IS NULL) + count_if(region_name IS NULL) + count_if(product_line IS NULL) + count_if(channel IS NULL) + count_if(sales_rep IS NULL) + count_if(quantity IS NULL) + count_if(unit_price IS NULL OR isnan(unit_price)) + count_if(discount IS NULL OR isnan(discount)) + count_if(amount IS NULL OR isnan(amount)) + count_if(cost IS NULL OR isnan(cost)) + count_if(profit IS NULL OR isnan(profit)) + count_if(currency IS NULL) + count_if(status IS NULL) + count_if(is_return IS NULL) + count_if(notes IS NULL) + count_if(loaded_at IS NULL) AS missing_cells FROM ledger_lines
), d AS (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT * FROM ledger_lines))
SELECT n_rows::BIGINT AS n_rows, 20 AS n_columns, 7 AS n_numeric, 10 AS n_string, 2 AS n_timestamp,
       missing_cells::BIGINT AS missing_cells, 100.0 * missing_cells / (n_rows * 20) AS missing_pct,
       (n_rows - n_distinct)::BIGINT AS duplicate_rows, 100.0 * (n_rows - n_distinct) / n_rows AS duplicate_pct,
       100.0 * missing_cells / (n_rows * 20) < 10 AS ready
FROM s, d
