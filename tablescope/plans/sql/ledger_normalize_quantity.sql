-- Min-max scaled quantity per ledger row, gaps filled with the mean.
WITH f AS (SELECT avg(quantity) AS m, min(quantity) AS lo, max(quantity) AS hi FROM ledger_lines)
SELECT ledger_lines.*, CASE WHEN f.hi = f.lo THEN 0.0 ELSE (coalesce(ledger_lines.quantity, f.m) - f.lo) / (f.hi - f.lo) END AS quantity_normalize
FROM ledger_lines, f
