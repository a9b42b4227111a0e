"""Models over the indicators: peer groups of operators and a cancellation-risk score.

Both use Spark MLlib estimators, which train with distributed aggregations
over the partitions of their input.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators.current_state import latest_records
from planmetrics.operators.network import join_on_plan, plan_labels
from planmetrics.sources.workspace import checkpoint_root

PROFILE_FEATURES = ("elderly_pct", "dependency_ratio", "ageing_index", "collective_pct")


def operator_profile_clusters(report: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means peer groups of operators on their four indicators.

    Ratios are heavy-tailed (ageing indexes run into the thousands), so each is
    taken as ``log1p`` and standardised; a missing ratio gets the column mean.
    The output keeps the raw indicators next to the cluster number and the
    distance to the cluster centre in the scaled space. Operators without
    beneficiaries have no profile: their cluster and distance are null.
    """
    has_profile = F.coalesce(F.col("beneficiary_count") > 0, F.lit(False)).alias("_has_profile")
    logged = report.select(
        "operator_id", has_profile, *PROFILE_FEATURES, *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"_l_{c}") for c in PROFILE_FEATURES]
    )
    checkpoint_root(report.sparkSession)
    logged = logged.checkpoint(eager=True)  # the fits below each read it; never recompute the report
    profiles = logged.where("_has_profile")
    nothing = [F.lit(None).cast("int").alias("cluster"), *PROFILE_FEATURES, F.lit(None).cast("double").alias("distance")]
    others = logged.where("NOT _has_profile").select("operator_id", *nothing)
    if profiles.isEmpty():
        return others
    inputs = [f"_l_{c}" for c in PROFILE_FEATURES]
    imputed = [f"_i_{c}" for c in PROFILE_FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=inputs, outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=20),
        ]
    )
    model: PipelineModel = pipeline.fit(profiles)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(profiles)
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    arr = vector_to_array("_features")
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(arr, F.element_at(centre_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    found = scored.select("operator_id", F.col("cluster").cast("int"), *PROFILE_FEATURES, distance.alias("distance"))
    return found.unionByName(others)


def beneficiary_features(ben: DataFrame, prov: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """One row per beneficiary: features of its latest record, labelled by that record's cancellation.

    A beneficiary whose latest record carries a cancellation has left; the
    features (age, sex, state, operator, plan contract type) never include the
    cancellation field itself.
    """
    latest = latest_records(ben).select(
        "bene_id",
        "cd_plano",
        C.operator_code().alias("operator_id"),
        F.coalesce(C.clean_sex(), F.lit("unknown")).alias("sex"),
        F.coalesce(F.col("sg_uf"), F.lit("unknown")).alias("state"),
        C.age("dt_nascimento", as_of).alias("age"),
        C.is_active().alias("active"),
    )
    labels = plan_labels(prov).withColumnRenamed("id_plano", "cd_plano")
    rows = join_on_plan(latest, labels, ["cd_plano"]).withColumn("label", (~F.col("active")).cast("double"))
    plausible_age = F.when(F.col("age").between(0, 120), F.col("age"))
    return rows.select(
        "bene_id",
        "operator_id",
        "active",
        "label",
        "sex",
        "state",
        F.coalesce(F.col("operator_id").cast("string"), F.lit("unknown")).alias("operator"),
        F.coalesce(F.col("plan_label"), F.lit("unknown")).alias("contract_type"),
        F.coalesce(plausible_age, F.lit(-1)).cast("double").alias("age_value"),
        plausible_age.isNull().cast("double").alias("age_unknown"),
    )


def cancellation_risk_pipeline() -> Pipeline:
    """One-hot categorical features, age, and a regularised logistic regression."""
    cats = ["sex", "state", "operator", "contract_type"]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=[f"_ix_{c}" for c in cats], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"_ix_{c}" for c in cats], outputCols=[f"_oh_{c}" for c in cats], handleInvalid="keep"),
            VectorAssembler(inputCols=[*[f"_oh_{c}" for c in cats], "age_value", "age_unknown"], outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.1, maxIter=50),
        ]
    )


def train_cancellation_risk(features: DataFrame) -> PipelineModel:
    return cancellation_risk_pipeline().fit(features)


def score_cancellation_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of cancelling for each active beneficiary."""
    scored = model.transform(features.where(F.col("active")))
    return scored.select(
        "bene_id", "operator_id", F.element_at(vector_to_array("probability"), 2).alias("cancel_probability")
    )


def cancellation_risk_model(ben: DataFrame, prov: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Train on every beneficiary and score the active ones."""
    checkpoint_root(ben.sparkSession)
    features = beneficiary_features(ben, prov, as_of).checkpoint(eager=True)
    model = train_cancellation_risk(features)
    return score_cancellation_risk(model, features)
