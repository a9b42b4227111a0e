-- Every raw contract label with its canonical type.
-- DuckDB over the raw tables registered as views under their own names.
SELECT de_tipo_contratacao AS raw_label, count(*) AS row_count,
       CASE strip_accents(upper(trim(replace(de_tipo_contratacao, 'Ãƒ', 'Ã')))) WHEN 'COLETIVO EMPRESARIAL' THEN 'corporate' WHEN 'INDIVIDUAL OU FAMILIAR' THEN 'individual'
                    WHEN 'COLETIVO POR ADESAO' THEN 'affinity' ELSE 'other' END AS canonical,
       coalesce(de_tipo_contratacao IN ('COLETIVO EMPRESARIAL', 'INDIVIDUAL OU FAMILIAR', 'COLETIVO POR ADESAO', 'COLETIVO POR ADESÃO'), false) AS exact_match
FROM plan_providers GROUP BY de_tipo_contratacao
