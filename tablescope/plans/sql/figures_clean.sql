-- Company figures cleaned: median revenue and modal text fill gaps, then repeats are dropped.
SELECT DISTINCT coalesce(tickers, (SELECT v FROM (SELECT tickers AS v, count(*) AS k FROM company_figures WHERE tickers IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS tickers, coalesce(eps, (SELECT v FROM (SELECT eps AS v, count(*) AS k FROM company_figures WHERE eps IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS eps, coalesce(revenue::DOUBLE, (SELECT quantile_cont(revenue, 0.5) FROM company_figures)) AS revenue, coalesce(price, (SELECT v FROM (SELECT price AS v, count(*) AS k FROM company_figures WHERE price IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS price, coalesce(people, (SELECT v FROM (SELECT people AS v, count(*) AS k FROM company_figures WHERE people IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS people, coalesce(sector, (SELECT v FROM (SELECT sector AS v, count(*) AS k FROM company_figures WHERE sector IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS sector, fiscal_year FROM company_figures
