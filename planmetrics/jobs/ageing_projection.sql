-- Age indicators of the next ten years if nobody joins and people leave at today's rates.
-- DuckDB over the raw tables registered as views under their own names.
WITH people AS (
    SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id,
           CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS birth_year,
           NOT coalesce(cd_bene_motiv_cancelamento <> '', false) AS active
    FROM (SELECT *, row_number() OVER (PARTITION BY bene_id ORDER BY ref_month DESC NULLS LAST, dt_carga DESC NULLS LAST, source_file ASC NULLS LAST,
                 cd_plano ASC NULLS LAST, cd_operadora ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                 cd_bene_motiv_cancelamento ASC NULLS LAST, tp_sexo ASC NULLS LAST, sg_uf ASC NULLS LAST,
                 cd_municipio ASC NULLS LAST) AS rn FROM beneficiaries) WHERE rn = 1
),
rates AS (
    SELECT CASE WHEN 2024 - birth_year < 15 THEN 0 WHEN 2024 - birth_year < 60 THEN 1 ELSE 2 END AS age_group, count(*) FILTER (WHERE NOT active) / count(*) AS leaving
    FROM people WHERE birth_year IS NOT NULL GROUP BY age_group
),
births AS (SELECT DISTINCT birth_year FROM people WHERE birth_year IS NOT NULL),
years AS (SELECT CAST(unnest(range(2024, 2035)) AS INTEGER) AS year),
kept AS (
    SELECT birth_year, y.year, coalesce(product(1 - coalesce(leaving, 0)) FILTER (WHERE b.year < y.year), 1) AS weight
    FROM births, years y, years b LEFT JOIN rates ON age_group = CASE WHEN b.year - birth_year < 15 THEN 0 WHEN b.year - birth_year < 60 THEN 1 ELSE 2 END
    GROUP BY birth_year, y.year
),
counts AS (
    SELECT operator_id, year, sum(weight) AS total, coalesce(sum(weight) FILTER (WHERE year - birth_year <= 15), 0) AS young,
           coalesce(sum(weight) FILTER (WHERE year - birth_year >= 60), 0) AS elderly, coalesce(sum(weight) FILTER (WHERE year - birth_year BETWEEN 15 AND 59), 0) AS working
    FROM people JOIN kept USING (birth_year) WHERE active AND operator_id IS NOT NULL GROUP BY operator_id, year
)
SELECT operator_id, year, total AS beneficiaries, elderly / nullif(total, 0) * 100 AS elderly_pct,
       (young + elderly) / nullif(working, 0) * 100 AS dependency_ratio, elderly / nullif(young, 0) * 100 AS ageing_index
FROM counts
