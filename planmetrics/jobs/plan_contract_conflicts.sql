-- Plans whose rows disagree on contract label or operator.
-- DuckDB over the raw tables registered as views under their own names.
SELECT id_plano, count(DISTINCT de_tipo_contratacao) AS label_count,
       count(DISTINCT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END) AS operator_count,
       list_sort(list(DISTINCT de_tipo_contratacao) FILTER (WHERE de_tipo_contratacao IS NOT NULL)) AS labels,
       count(*) AS row_count
FROM plan_providers GROUP BY id_plano
HAVING count(DISTINCT de_tipo_contratacao) > 1 OR count(DISTINCT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END) > 1
