-- Plan-provider rows.
-- DuckDB over the raw tables registered as views under their own names.
SELECT count(*) AS row_count FROM plan_providers
