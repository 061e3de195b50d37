-- Share of rows carrying each row's customer name.
SELECT ledger_lines.*, f.k / (SELECT count(customer_name) FROM ledger_lines)::DOUBLE AS customer_name_freq
FROM ledger_lines LEFT JOIN (SELECT customer_name AS c, count(*) AS k FROM ledger_lines WHERE customer_name IS NOT NULL GROUP BY 1) f
  ON ledger_lines.customer_name = f.c
