-- The saved operator list.
-- DuckDB over the raw tables registered as views under their own names.
SELECT idx, operadoras FROM operator_list
