-- For every plan, the plan of another operator that shares the most hospitals with it.
-- DuckDB over the raw tables registered as views under their own names.
WITH coded AS (SELECT id_plano, cd_cnes, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id
               FROM plan_providers WHERE id_plano IS NOT NULL),
operators AS (
    SELECT id_plano, operator_id FROM coded WHERE operator_id IS NOT NULL GROUP BY id_plano, operator_id
    QUALIFY row_number() OVER (PARTITION BY id_plano ORDER BY count(*) DESC, operator_id) = 1
),
network AS (SELECT DISTINCT id_plano, o.operator_id, cd_cnes FROM coded c JOIN operators o USING (id_plano) WHERE cd_cnes IS NOT NULL),
sizes AS (SELECT id_plano, count(*) AS hospitals FROM network GROUP BY id_plano),
shared AS (
    SELECT a.id_plano AS plan_id, a.operator_id, b.id_plano AS other, b.operator_id AS other_operator, count(*) AS n
    FROM network a JOIN network b ON a.cd_cnes = b.cd_cnes AND a.operator_id <> b.operator_id GROUP BY ALL
)
SELECT plan_id, operator_id, s.hospitals, other AS substitute_plan_id, other_operator AS substitute_operator_id, n AS shared_hospitals, n / s.hospitals * 100 AS kept_pct
FROM shared JOIN sizes s ON s.id_plano = plan_id JOIN sizes o ON o.id_plano = other
QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY n DESC, o.hospitals, other) = 1
