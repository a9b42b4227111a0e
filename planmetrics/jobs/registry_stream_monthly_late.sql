-- On-time and late rows per month and operator (sixty days after the month's end).
-- DuckDB over the raw tables registered as views under their own names.
SELECT ref_month, operator_id,
       count(*) FILTER (WHERE on_time) AS on_time_rows, count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM (SELECT ref_month, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, epoch_us(dt_carga) < epoch_us(CAST(make_date(ref_month // 100, ref_month % 100, 1) + INTERVAL 1 MONTH + INTERVAL 60 DAY AS TIMESTAMP)) AS on_time FROM beneficiaries)
WHERE operator_id IS NOT NULL GROUP BY ref_month, operator_id
