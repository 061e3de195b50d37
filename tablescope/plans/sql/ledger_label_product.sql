-- Integer code of the product line by sorted position (missing as Missing).
SELECT ledger_lines.*, v.code AS product_line_encoded FROM ledger_lines
JOIN (SELECT p, (row_number() OVER (ORDER BY p) - 1)::INT AS code FROM (SELECT DISTINCT coalesce(product_line, 'Missing') AS p FROM ledger_lines)) v
  ON coalesce(ledger_lines.product_line, 'Missing') = v.p
