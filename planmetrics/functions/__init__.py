"""Column expressions: code parsing, ages, percentages, flags and label repair."""

from planmetrics.functions.columns import (
    AFFINITY_DISPLAY_LABEL,
    AFFINITY_LABELS,
    CORPORATE_LABEL,
    DEFAULT_AS_OF,
    ELDERLY_MIN_AGE,
    INDIVIDUAL_LABEL,
    WORKING_MAX_AGE,
    WORKING_MIN_AGE,
    YOUNG_MAX_AGE,
    age,
    age_in_years,
    as_of_date,
    as_of_year,
    birth_year,
    canonical_contract_text,
    clean_sex,
    contract_category,
    elderly,
    is_active,
    is_cancelled,
    micros_since,
    month_start,
    next_month_start,
    operator_code,
    parse_code,
    percent,
    shift_month,
    whole_days_since,
    working_age,
    young,
)

__all__ = [
    "AFFINITY_DISPLAY_LABEL",
    "AFFINITY_LABELS",
    "CORPORATE_LABEL",
    "DEFAULT_AS_OF",
    "ELDERLY_MIN_AGE",
    "INDIVIDUAL_LABEL",
    "WORKING_MAX_AGE",
    "WORKING_MIN_AGE",
    "YOUNG_MAX_AGE",
    "age",
    "age_in_years",
    "as_of_date",
    "as_of_year",
    "birth_year",
    "canonical_contract_text",
    "clean_sex",
    "contract_category",
    "elderly",
    "is_active",
    "is_cancelled",
    "micros_since",
    "month_start",
    "next_month_start",
    "operator_code",
    "parse_code",
    "percent",
    "shift_month",
    "whole_days_since",
    "working_age",
    "young",
]
