-- The reference date and year on every registry row.
-- DuckDB over the raw tables registered as views under their own names.
SELECT bene_id, '2024-01-01' AS as_of_date, 2024 AS as_of_year FROM beneficiaries
