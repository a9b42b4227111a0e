-- Age measures and indicators per month and operator.
-- DuckDB over the raw tables registered as views under their own names.
SELECT ref_month, operator_id, beneficiary_count, young_count, elderly_count, working_age_count,
       elderly_count / NULLIF(beneficiary_count, 0) * 100 AS elderly_pct,
       (young_count + elderly_count) / NULLIF(working_age_count, 0) * 100 AS dependency_ratio, elderly_count / NULLIF(young_count, 0) * 100 AS ageing_index, mean_age
FROM (SELECT ref_month, operator_id, count(*) AS beneficiary_count,
       count(*) FILTER (WHERE age <= 15) AS young_count,
       count(*) FILTER (WHERE age >= 60) AS elderly_count,
       count(*) FILTER (WHERE age BETWEEN 15 AND 59) AS working_age_count, avg(age) AS mean_age
      FROM (SELECT ref_month, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, 2024 - CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS age FROM beneficiaries)
      WHERE operator_id IS NOT NULL GROUP BY ref_month, operator_id)
