"""Hospital networks of plans and operators, and beneficiaries seen through their plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators.breakdowns import approx_distinct
from planmetrics.operators.current_state import latest_records
from planmetrics.operators.ranking import global_positions
from planmetrics.sources.workspace import checkpoint_root


def _keyed(prov: DataFrame, *cols: str) -> DataFrame:
    return prov.select(C.operator_code().alias("operator_id"), *cols)


def plan_network_size(prov: DataFrame) -> DataFrame:
    """Per plan: its smallest operator code, rows, distinct providers and distinct states."""
    return _keyed(prov, "id_plano", "cd_cnes", "sg_uf").groupBy("id_plano").agg(
        F.min("operator_id").alias("operator_id"),
        F.count(F.lit(1)).alias("provider_rows"),
        F.count_distinct("cd_cnes").alias("distinct_providers"),
        F.count_distinct("sg_uf").alias("distinct_states"),
    )


def operator_network_by_state(prov: DataFrame) -> DataFrame:
    """Per operator and provider state: distinct providers, distinct plans and rows."""
    rows = _keyed(prov, "id_plano", "cd_cnes", "sg_uf").where(F.col("operator_id").isNotNull() & F.col("sg_uf").isNotNull())
    return rows.groupBy("operator_id", "sg_uf").agg(
        F.count_distinct("cd_cnes").alias("distinct_providers"),
        F.count_distinct("id_plano").alias("distinct_plans"),
        F.count(F.lit(1)).alias("provider_rows"),
    )


def plans_per_operator_contract_type(prov: DataFrame) -> DataFrame:
    """Distinct plans and rows per operator and raw contract label (null is its own label)."""
    rows = _keyed(prov, "id_plano", F.col("de_tipo_contratacao").alias("contract_type")).where(
        F.col("operator_id").isNotNull()
    )
    return rows.groupBy("operator_id", "contract_type").agg(
        F.count_distinct("id_plano").alias("plans"), F.count(F.lit(1)).alias("provider_rows")
    )


def approx_distinct_hospitals(prov: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct hospital providers per operator (HLL sketch), plus exact rows."""
    rows = _keyed(prov, "cd_cnes").where(F.col("operator_id").isNotNull())
    return rows.groupBy("operator_id").agg(
        # Sketches skip empty texts, which are a code like any other here.
        approx_distinct(F.concat(F.lit("h"), "cd_cnes"), lg_config_k).alias("approx_hospitals"),
        F.count(F.lit(1)).alias("provider_rows"),
    )


def hospital_operator_reach(prov: DataFrame) -> DataFrame:
    """Hospitals by number of operators including them, with a global rank.

    The rank is a position in a total order (operators desc, plans desc, code
    asc) numbered with :func:`global_positions`, so the hospital list is never
    sorted in a single task.
    """
    rows = _keyed(prov, "cd_cnes", "id_plano", "nm_prestador").where(F.col("cd_cnes").isNotNull())
    per_hospital = rows.groupBy("cd_cnes").agg(
        F.min("nm_prestador").alias("provider_name"),
        F.count_distinct("operator_id").alias("operator_count"),
        F.count_distinct("id_plano").alias("plan_count"),
    )
    order = [F.col("operator_count").desc(), F.col("plan_count").desc(), F.col("cd_cnes").asc()]
    ranked = global_positions(per_hospital, order, "rank")
    return ranked.select("cd_cnes", "provider_name", "operator_count", "plan_count", F.col("rank").cast("int"))


def plan_labels(prov: DataFrame) -> DataFrame:
    """Each plan's most frequent non-null contract label (ties: smallest by code point)."""
    per_label = prov.where(F.col("de_tipo_contratacao").isNotNull()).groupBy("id_plano", "de_tipo_contratacao").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = per_label.groupBy("id_plano").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("de_tipo_contratacao").alias("label"))).alias("best")
    )
    return best.select("id_plano", F.col("best.label").alias("plan_label"))


# Rows without a plan are spread over this many join keys.
NULL_PLAN_SALTS = 1024


def join_on_plan(records: DataFrame, plans: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of beneficiary records to per-plan rows on ``keys`` (``cd_plano`` first).

    A record without a plan can match nothing, but a plain shuffle join would
    hash all of them to one task. Each side gets a salt column that is 0 on
    every plan row and on records with a plan, and a pseudo-random 1..1024
    (from ``bene_id``) on records without one, so those records spread over
    many tasks and still match nothing.
    """
    salt = F.when(F.col("cd_plano").isNull(), F.pmod(F.xxhash64("bene_id"), F.lit(NULL_PLAN_SALTS)) + 1).otherwise(0)
    # Derived from a column rather than a literal, so the optimizer keeps the
    # salt in the join key (a literal 0 would be folded into a filter).
    plan_salt = F.col("cd_plano") * F.lit(0)
    joined = records.withColumn("_salt", salt).join(plans.withColumn("_salt", plan_salt), [*keys, "_salt"], "left")
    return joined.drop("_salt")


def beneficiaries_by_plan_contract_type(ben: DataFrame, prov: DataFrame) -> DataFrame:
    """Beneficiaries (latest record each) per operator and the contract label of their plan.

    Beneficiaries are counted per operator and plan first, so the join sees
    one row per pair instead of one per beneficiary.
    """
    latest = latest_records(ben).select("cd_plano", C.operator_code().alias("operator_id"), C.is_active().alias("active"))
    counts = latest.where(F.col("operator_id").isNotNull()).groupBy("operator_id", "cd_plano").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("active").alias("n_active")
    )
    labels = plan_labels(prov).withColumnRenamed("id_plano", "cd_plano")
    rows = counts.join(labels, "cd_plano", "left").withColumn("contract_type", F.coalesce("plan_label", F.lit("unknown")))
    return rows.groupBy("operator_id", "contract_type").agg(
        F.sum("n").alias("beneficiaries"), F.sum("n_active").alias("active_beneficiaries")
    )


def beneficiaries_with_local_hospital(ben: DataFrame, prov: DataFrame) -> DataFrame:
    """Per operator and state: beneficiaries whose plan lists a hospital in their own state.

    As above, beneficiaries are counted per operator, plan and state before the join.
    """
    latest = latest_records(ben).select("cd_plano", "sg_uf", C.operator_code().alias("operator_id"))
    counts = latest.where(F.col("operator_id").isNotNull() & F.col("sg_uf").isNotNull()).groupBy(
        "operator_id", "cd_plano", "sg_uf"
    ).agg(F.count(F.lit(1)).alias("n"))
    local_pairs = prov.select(F.col("id_plano").alias("cd_plano"), "sg_uf").where(
        F.col("sg_uf").isNotNull()
    ).distinct().withColumn("local", F.lit(True))
    g = counts.join(local_pairs, ["cd_plano", "sg_uf"], "left").groupBy("operator_id", "sg_uf").agg(
        F.sum("n").alias("beneficiaries"), F.sum(F.when(F.col("local"), F.col("n")).otherwise(0)).alias("with_local_hospital")
    )
    return g.withColumn("share_pct", C.percent("with_local_hospital", "beneficiaries"))


def operator_network_components(prov: DataFrame) -> DataFrame:
    """Connected components of operators linked by shared hospital providers.

    Every operator is linked to the smallest operator of each of its
    hospitals; the distinct links, whose number does not grow with the
    hospitals, connect the same operators. Each round, every operator takes
    the smallest component of those it is linked with. Components only
    decrease, so the loop ends when their sum stays; each round is
    checkpointed to cut the lineage.
    """
    checkpoint_root(prov.sparkSession)
    edges = _keyed(prov, "cd_cnes").where(F.col("operator_id").isNotNull() & F.col("cd_cnes").isNotNull())
    shared = edges.groupBy("cd_cnes").agg(F.collect_set("operator_id").alias("operators"))
    pairs = shared.select(F.explode("operators").alias("operator_id"), F.array_min("operators").alias("other")).distinct()
    both = F.explode(F.array("operator_id", "other")).alias("operator_id")
    links = pairs.select(both, F.array("operator_id", "other").alias("ends"))
    links = links.select("operator_id", F.explode("ends").alias("other")).distinct().checkpoint(eager=True)
    labels = links.select("operator_id").distinct().withColumn("component_id", F.col("operator_id"))
    before = None
    while True:
        other = labels.withColumnRenamed("operator_id", "other")
        labels = links.join(other, "other").groupBy("operator_id").agg(F.min("component_id").alias("component_id")).checkpoint(eager=True)
        total = labels.agg(F.sum("component_id")).first()[0]
        if total == before:
            break
        before = total
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("operator_id", "component_id", "component_size")


def hospital_network_density(ben: DataFrame, prov: DataFrame) -> DataFrame:
    """Per operator and state: current beneficiaries, distinct hospitals, hospitals per 10,000.

    Beneficiaries are counted once, from their latest record and that record's
    state; hospitals are the distinct providers the operator's plans list in
    the state. Both sides are small aggregates (one row per operator and
    state) before they meet in a full outer join.
    """
    latest = latest_records(ben).select(C.operator_code().alias("operator_id"), "sg_uf").where(
        F.col("operator_id").isNotNull() & F.col("sg_uf").isNotNull()
    )
    people = latest.groupBy("operator_id", "sg_uf").agg(F.count(F.lit(1)).alias("beneficiaries"))
    network = _keyed(prov, "sg_uf", "cd_cnes").where(F.col("operator_id").isNotNull() & F.col("sg_uf").isNotNull())
    hospitals = network.groupBy("operator_id", "sg_uf").agg(F.count_distinct("cd_cnes").alias("hospitals"))
    both = people.join(hospitals, ["operator_id", "sg_uf"], "full").fillna(0, subset=["beneficiaries", "hospitals"])
    density = F.try_divide(F.col("hospitals") * F.lit(10_000), F.col("beneficiaries"))
    return both.select("operator_id", "sg_uf", "beneficiaries", "hospitals", density.cast("double").alias("hospitals_per_10k"))


def plan_contract_types(prov: DataFrame) -> DataFrame:
    """``plan`` and ``kind``: the most frequent canonical contract type of its labels (ties: the alphabetically first)."""
    labels = prov.where(F.col("de_tipo_contratacao").isNotNull()).groupBy(
        F.col("id_plano").alias("plan"), C.contract_category().alias("kind")
    ).agg((-F.count(F.lit(1))).alias("neg_n"))
    return labels.groupBy("plan").agg(F.min(F.struct("neg_n", "kind"))["kind"].alias("kind"))


def plan_churn_by_contract_type(ben: DataFrame, prov: DataFrame) -> DataFrame:
    """Cancelled beneficiaries per operator and contract type of the last plan each of them had.

    A plan's type is the most frequent canonical one of its labels (ties: the
    alphabetically first), ``unknown`` without any. Operator and status come
    from the latest record; where that has no plan, the latest record with one
    gives the plan.
    """
    # At most two records of a beneficiary are left: the latest with a plan and the latest without.
    candidates = latest_records(ben, ("bene_id", F.col("cd_plano").isNull()))
    candidates = candidates.withColumn("plan", F.max("cd_plano").over(Window.partitionBy("bene_id")))
    latest = latest_records(candidates).select("plan", C.operator_code().alias("operator_id"), (~C.is_active()).alias("gone"))
    counts = latest.where(F.col("operator_id").isNotNull()).groupBy("operator_id", "plan").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("gone").alias("n_gone")
    )
    g = counts.join(plan_contract_types(prov), "plan", "left").groupBy("operator_id", F.coalesce("kind", F.lit("unknown")).alias("contract_type")).agg(
        F.sum("n").alias("beneficiaries"), F.sum("n_gone").alias("cancelled")
    )
    return g.withColumn("cancelled_pct", C.percent("cancelled", "beneficiaries"))


def served_groups(ben: DataFrame, prov: DataFrame) -> DataFrame:
    """Active beneficiaries counted per plan and state (``n``), with the ``hospitals`` of the plan there; groups without any are left out."""
    latest = latest_records(ben).where(C.is_active()).groupBy("cd_plano", "sg_uf").agg(F.count(F.lit(1)).alias("n"))
    networks = prov.where(F.col("cd_cnes").isNotNull()).groupBy(F.col("id_plano").alias("cd_plano"), "sg_uf").agg(
        F.collect_set("cd_cnes").alias("hospitals")
    )
    return latest.join(networks, ["cd_plano", "sg_uf"])


def hospital_loss_impact(ben: DataFrame, prov: DataFrame) -> DataFrame:
    """Per hospital: active beneficiaries it serves in their state, and those that no other hospital of their plan serves there.

    Beneficiaries are counted per plan and state before they meet the plan's hospitals there.
    """
    served = served_groups(ben, prov).withColumn("only", F.size("hospitals") == 1)
    return served.select("cd_plano", "n", "only", F.explode("hospitals").alias("cd_cnes")).groupBy("cd_cnes").agg(
        F.sum("n").alias("beneficiaries"),
        F.sum(F.when(F.col("only"), F.col("n")).otherwise(0)).alias("left_without"),
        F.count_distinct(F.when(F.col("only"), F.col("cd_plano"))).alias("affected_plans"),
    )
