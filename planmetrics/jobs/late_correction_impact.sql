-- Regular and correction-file rows per month and operator.
-- DuckDB over the raw tables registered as views under their own names.
SELECT ref_month, operator_id, count(*) FILTER (WHERE NOT corr) AS regular_rows,
       count(*) FILTER (WHERE corr) AS correction_rows,
       count(*) FILTER (WHERE corr) / NULLIF(count(*) FILTER (WHERE NOT corr), 0) * 100 AS change_pct,
       CAST(max(CASE WHEN corr THEN floor((epoch_us(dt_carga) - epoch_us(CAST(make_date(ref_month // 100, ref_month % 100, 1) + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000) END) AS INTEGER) AS max_delay_days
FROM (SELECT *, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, coalesce(source_file LIKE '%\_retif.csv' ESCAPE '\', false) AS corr FROM beneficiaries)
WHERE operator_id IS NOT NULL GROUP BY ref_month, operator_id
