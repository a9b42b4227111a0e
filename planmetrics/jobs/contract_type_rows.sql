-- Plan-provider rows with an affinity-group label.
-- DuckDB over the raw tables registered as views under their own names.
SELECT id_plano, cd_operadora, de_tipo_contratacao FROM plan_providers WHERE de_tipo_contratacao IN ('COLETIVO POR ADESAO', 'COLETIVO POR ADESÃO')
