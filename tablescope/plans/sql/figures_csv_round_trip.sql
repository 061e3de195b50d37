-- Company figures as they read back from a CSV export, every column as text.
SELECT tickers, eps, revenue::VARCHAR AS revenue, price, people, sector, fiscal_year::VARCHAR AS fiscal_year FROM company_figures
