-- Ledger without whole-row repeats.
SELECT DISTINCT * FROM ledger_lines
