-- Every ledger row with every value unchanged.
SELECT * FROM ledger_lines
