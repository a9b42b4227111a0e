-- Product-limit estimate of the months that people stay in a plan, per contract type.
-- DuckDB over the raw tables registered as views under their own names.
WITH monthly AS (
    SELECT bene_id, ref_month, cd_plano, NOT coalesce(cd_bene_motiv_cancelamento <> '', false) AS active
    FROM (SELECT *, row_number() OVER (PARTITION BY bene_id, ref_month ORDER BY dt_carga DESC NULLS LAST, source_file ASC NULLS LAST,
                 cd_plano ASC NULLS LAST, cd_operadora ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                 cd_bene_motiv_cancelamento ASC NULLS LAST, tp_sexo ASC NULLS LAST, sg_uf ASC NULLS LAST,
                 cd_municipio ASC NULLS LAST) AS rn FROM beneficiaries) WHERE rn = 1
),
records AS (SELECT *, row_number() OVER (PARTITION BY bene_id ORDER BY ref_month) AS n FROM monthly WHERE NOT active OR cd_plano IS NOT NULL),
-- Records of one stay share the difference of their place among all records and among those of that plan.
stays AS (
    SELECT bene_id, cd_plano, min(ref_month) AS first_month, max(n) AS last_n FROM (
        SELECT *, n - row_number() OVER (PARTITION BY bene_id, cd_plano ORDER BY n) AS run FROM records WHERE active
    ) GROUP BY bene_id, cd_plano, run
),
ends AS (
    SELECT s.cd_plano, r.ref_month IS NOT NULL AS ended, coalesce(r.ref_month, (SELECT max(ref_month) FROM beneficiaries)) AS last_month, first_month
    FROM stays s LEFT JOIN records r ON r.bene_id = s.bene_id AND r.n = s.last_n + 1
),
kinds AS (
    SELECT id_plano, kind, row_number() OVER (PARTITION BY id_plano ORDER BY count(*) DESC, kind) AS r FROM (
        SELECT id_plano, CASE strip_accents(upper(trim(replace(de_tipo_contratacao, 'Ãƒ', 'Ã')))) WHEN 'COLETIVO EMPRESARIAL' THEN 'corporate'
                    WHEN 'INDIVIDUAL OU FAMILIAR' THEN 'individual' WHEN 'COLETIVO POR ADESAO' THEN 'affinity' ELSE 'other' END AS kind
        FROM plan_providers WHERE de_tipo_contratacao IS NOT NULL
    ) GROUP BY id_plano, kind
),
lengths AS (
    SELECT coalesce(kind, 'unknown') AS contract_type, ended,
           CAST((last_month // 100 - first_month // 100) * 12 + last_month % 100 - first_month % 100 AS INTEGER) AS months
    FROM ends LEFT JOIN kinds ON id_plano = cd_plano AND r = 1
),
counts AS (
    SELECT a.contract_type, a.months, count(*) AS at_risk, count(*) FILTER (WHERE b.ended AND b.months = a.months) AS ended
    FROM (SELECT DISTINCT contract_type, months FROM lengths WHERE ended) a JOIN lengths b ON a.contract_type = b.contract_type AND b.months >= a.months
    GROUP BY a.contract_type, a.months
)
SELECT contract_type, months, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY contract_type ORDER BY months) AS survival FROM counts
