-- The sixteen smallest codes of the saved operator list.
-- DuckDB over the raw tables registered as views under their own names.
SELECT DISTINCT CAST(operadoras AS INTEGER) AS operator_id FROM operator_list ORDER BY 1 LIMIT 16
