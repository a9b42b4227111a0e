-- Contract-type pie of the chosen operator.
-- DuckDB over the raw tables registered as views under their own names.
WITH chosen AS (SELECT (SELECT CAST(operadoras AS INTEGER) FROM operator_list WHERE idx = 14) AS operator_id),
counts AS (
    SELECT CAST(count(*) FILTER (WHERE de_tipo_contratacao = 'COLETIVO EMPRESARIAL') AS BIGINT) AS corporate,
           CAST(count(*) FILTER (WHERE de_tipo_contratacao = 'INDIVIDUAL OU FAMILIAR') AS BIGINT) AS individual,
           CAST(count(*) FILTER (WHERE de_tipo_contratacao IN ('COLETIVO POR ADESAO', 'COLETIVO POR ADESÃO')) AS BIGINT) AS affinity
    FROM plan_providers WHERE CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END = (SELECT operator_id FROM chosen)
), slices AS (
    SELECT 'COLETIVO EMPRESARIAL' AS contract_type, corporate AS row_count, corporate + individual + affinity AS total FROM counts
    UNION ALL SELECT 'INDIVIDUAL OU FAMILIAR', individual, corporate + individual + affinity FROM counts
    UNION ALL SELECT 'COLETIVO POR ADESÃO', affinity, corporate + individual + affinity FROM counts
)
SELECT chosen.operator_id, contract_type, row_count, row_count / NULLIF(total, 0) * 100 AS share_pct
FROM slices, chosen WHERE chosen.operator_id IS NOT NULL
