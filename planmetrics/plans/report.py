"""The operator report: age profile, contract mix and indicators of every operator.

Plan shape (one scan of each input, whatever the number of operators):

1. registry  -> partial/final aggregate by operator: rows, three age bands,
   sum and count of known ages;
2. providers -> partial/final aggregate by operator: rows and the three
   contract-type counts;
3. full outer join of the two aggregates on ``operator_id``;
4. the two global measures (all provider rows, mean of all known ages) are
   totals over the aggregated rows, attached with a window. That window sees
   one row per operator code, never raw rows, so it stays small at any input
   size;
5. only then are null codes dropped and an operator roster applied, so the
   global measures cover every row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators.filters import active_beneficiaries, for_operators
from planmetrics.operators.indicators import contract_total, with_indicators
from planmetrics.sources.readers import schema_of
from planmetrics.operators.measures import (
    CONTRACT_COUNT_COLUMNS,
    REGISTRY_COUNT_COLUMNS,
    contract_type_measures,
    provider_profile,
    registry_profile,
)

REPORT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("operator_id", "int"),
    ("beneficiary_count", "bigint"),
    ("provider_rows", "bigint"),
    ("young_count", "bigint"),
    ("elderly_count", "bigint"),
    ("working_age_count", "bigint"),
    ("corporate_count", "bigint"),
    ("individual_count", "bigint"),
    ("affinity_count", "bigint"),
    ("collective_count", "bigint"),
    ("contract_total", "bigint"),
    ("collective_pct", "double"),
    ("elderly_pct", "double"),
    ("dependency_ratio", "double"),
    ("ageing_index", "double"),
    ("mean_age", "double"),
)
REPORT_SCHEMA = schema_of(REPORT_COLUMNS)
REPORT_COLUMN_NAMES = [n for n, _ in REPORT_COLUMNS]

# The five dashboard cards, in display order, with their units.
KPI_CARDS: tuple[tuple[str, str], ...] = (
    ("elderly_pct", "%"),
    ("dependency_ratio", "%"),
    ("ageing_index", "%"),
    ("mean_age", "years"),
    ("collective_pct", "%"),
)


def _assemble(
    reg: DataFrame,
    pro: DataFrame,
    keys: Sequence[str],
    global_keys: Sequence[str],
    mean_scope: str,
) -> DataFrame:
    """Join registry and provider aggregates and attach the global measures.

    ``keys`` is the join key (``operator_id`` plus e.g. ``ref_month``);
    ``global_keys`` partitions the global totals (empty for the whole table).
    """
    pro = pro.withColumnRenamed("provider_rows", "operator_provider_rows")
    totals = Window.partitionBy(*global_keys)
    if mean_scope == "global":
        mean = F.try_divide(F.sum("age_sum").over(totals), F.sum("age_count").over(totals))
    elif mean_scope == "operator":
        mean = F.try_divide(F.col("age_sum"), F.col("age_count"))
    else:
        raise ValueError("mean_scope must be 'global' or 'operator'")
    counts = [*REGISTRY_COUNT_COLUMNS, *CONTRACT_COUNT_COLUMNS]
    joined = reg.join(pro, list(keys), "full").select(
        *keys,
        *counts,
        F.sum("operator_provider_rows").over(totals).alias("provider_rows"),
        mean.cast("double").alias("mean_age"),
    )
    filled = joined.where(F.col("operator_id").isNotNull()).fillna(0, subset=[*counts, "provider_rows"])
    return with_indicators(filled)


def all_operator_report(
    ben: DataFrame,
    prov: DataFrame,
    operators: DataFrame | Iterable[int] | None = None,
    as_of: _dt.date | str | None = C.DEFAULT_AS_OF,
    active_only: bool = False,
    young_max: int = C.YOUNG_MAX_AGE,
    mean_scope: str = "global",
    affinity_labels: Iterable[str] = C.AFFINITY_LABELS,
) -> DataFrame:
    """One report row per operator code found in either table.

    Options: ``active_only`` drops cancelled registry rows first; ``young_max``
    is the upper age of the young band (15 overlaps the working-age band, 14
    makes the bands disjoint); ``mean_scope`` is ``global`` (mean age of the
    whole registry, on every row) or ``operator``; ``affinity_labels`` are the
    exact labels counted as affinity-group contracts. ``operators`` restricts
    the output (a list or a frame with ``operator_id``) without changing the
    global measures.
    """
    if active_only:
        ben = active_beneficiaries(ben)
    reg = registry_profile(ben, as_of=as_of, young_max=young_max)
    pro = provider_profile(prov, affinity_labels=tuple(affinity_labels))
    report = _assemble(reg, pro, ["operator_id"], [], mean_scope).select(*REPORT_COLUMN_NAMES)
    if operators is not None:
        report = for_operators(report, operators)
    return report


def operator_report(ben: DataFrame, prov: DataFrame, operator_id: int | DataFrame, **options) -> DataFrame:
    """The report row of one operator (empty when the code is in neither table)."""
    chosen = [operator_id] if isinstance(operator_id, int) else operator_id
    return all_operator_report(ben, prov, operators=chosen, **options)


def monthly_operator_report(
    ben: DataFrame,
    prov: DataFrame,
    months: Sequence[int],
    as_of: _dt.date | str | None = C.DEFAULT_AS_OF,
    young_max: int = C.YOUNG_MAX_AGE,
    affinity_labels: Iterable[str] = C.AFFINITY_LABELS,
) -> DataFrame:
    """The report computed separately for each listed month of the registry.

    Equivalent to running :func:`all_operator_report` once per month on the
    registry rows of that month, with the provider table used whole each time,
    but it scans each input once: the month filter is pushed into the registry
    scan, and the small provider aggregate is repeated for each listed month.
    """
    months = [int(m) for m in months]
    month_rows = ben.where(F.col("ref_month").isin(months))
    reg = registry_profile(month_rows, by=("ref_month", "operator_id"), as_of=as_of, young_max=young_max, extra=["ref_month"])
    pro = provider_profile(prov, affinity_labels=tuple(affinity_labels))
    pro = pro.withColumn("ref_month", F.explode(F.array(*[F.lit(m) for m in months])))
    rep = _assemble(reg, pro, ["ref_month", "operator_id"], ["ref_month"], "global")
    return rep.select("ref_month", *REPORT_COLUMN_NAMES)


def contract_mix(report: DataFrame) -> DataFrame:
    """Three rows per operator: contract type, its row count and its share of the three."""
    slices = F.array(
        F.struct(F.lit(C.CORPORATE_LABEL).alias("contract_type"), F.col("corporate_count").alias("row_count")),
        F.struct(F.lit(C.INDIVIDUAL_LABEL).alias("contract_type"), F.col("individual_count").alias("row_count")),
        F.struct(F.lit(C.AFFINITY_DISPLAY_LABEL).alias("contract_type"), F.col("affinity_count").alias("row_count")),
    )
    long = report.select("operator_id", "contract_total", F.inline(slices))
    return long.select(
        "operator_id",
        "contract_type",
        "row_count",
        C.percent(F.col("row_count"), F.col("contract_total")).alias("share_pct"),
    )


def kpi_rows(report: DataFrame) -> DataFrame:
    """The five dashboard indicators of each report row, one row per indicator."""
    cards = F.array(
        *[
            F.struct(F.lit(name).alias("indicator"), F.col(name).cast("double").alias("value"), F.lit(unit).alias("unit"))
            for name, unit in KPI_CARDS
        ]
    )
    return report.select("operator_id", F.inline(cards))


def kpi_cards(report: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """Indicator cards compared with a baseline report, or with themselves when none is given.

    ``relative_delta = (value - reference) / reference``, null when either is
    null or the reference is zero.
    """
    current = kpi_rows(report)
    if baseline is None:
        compared = current.withColumn("reference", F.col("value"))
    else:
        ref = kpi_rows(baseline).select("operator_id", "indicator", F.col("value").alias("reference"))
        compared = current.join(ref, ["operator_id", "indicator"], "left")
    return _with_delta(compared)


def _with_delta(cards: DataFrame) -> DataFrame:
    delta = F.try_divide(F.col("value") - F.col("reference"), F.col("reference"))
    return cards.select("operator_id", "indicator", "value", "unit", "reference", delta.cast("double").alias("relative_delta"))


def kpi_cards_vs_previous_month(
    ben: DataFrame,
    prov: DataFrame,
    month: int,
    as_of: _dt.date | str | None = C.DEFAULT_AS_OF,
) -> DataFrame:
    """Cards of every operator for ``month``, compared with the month before.

    The indicators of both months are brought into one row per operator, so
    each input is read once and no join is needed.
    """
    previous = C.shift_month(month, -1)
    both = monthly_operator_report(ben, prov, [month, previous], as_of=as_of)
    values = F.struct(*[F.col(name).cast("double").alias(name) for name, _ in KPI_CARDS])
    pairs = both.groupBy("operator_id").agg(
        F.max(F.when(F.col("ref_month") == month, values)).alias("now"),
        F.max(F.when(F.col("ref_month") == previous, values)).alias("before"),
    )
    cards = [
        F.struct(
            F.lit(name).alias("indicator"), F.col("now")[name].alias("value"), F.lit(unit).alias("unit"),
            F.col("before")[name].alias("reference"),
        )
        for name, unit in KPI_CARDS
    ]
    return _with_delta(pairs.where(F.col("now").isNotNull()).select("operator_id", F.inline(F.array(*cards))))


def chosen_operator(operator_list: DataFrame, position: int) -> DataFrame:
    """The operator at ``position`` of a saved operator list, as a one-column frame."""
    return operator_list.where(F.col("idx") == position).select(F.col("operadoras").cast("int").alias("operator_id"))


def operator_contract_pie(prov: DataFrame, operator: int | DataFrame) -> DataFrame:
    """Contract-type pie of one operator: always three rows, zero counts kept.

    Only that operator's provider rows are aggregated (the roster is applied
    before the shuffle); shares are of the sum of the three counts.
    """
    chosen = operator.select("operator_id").distinct() if isinstance(operator, DataFrame) else None
    keyed = prov.select(C.operator_code("cd_operadora").alias("operator_id"), "de_tipo_contratacao")
    if chosen is None:
        rows = keyed.where(F.col("operator_id") == F.lit(operator))
        base = rows.agg(*contract_type_measures()).withColumn("operator_id", F.lit(operator).cast("int"))
    else:
        rows = for_operators(keyed, operator)
        counts = rows.groupBy("operator_id").agg(*contract_type_measures())
        base = chosen.join(counts, "operator_id", "left").fillna(0, subset=list(CONTRACT_COUNT_COLUMNS))
    return contract_mix(base.withColumn("contract_total", contract_total()))
