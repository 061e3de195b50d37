-- Ledger rows with both a region and an amount.
SELECT * FROM ledger_lines WHERE region_name IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
