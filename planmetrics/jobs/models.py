"""Jobs that train models on the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planmetrics.operators.models import cancellation_risk_model as _risk
from planmetrics.sources import load_providers, load_registry


def cancellation_risk_model(spark: SparkSession, tables: str) -> DataFrame:
    """Cancellation probability of every active beneficiary from a logistic model."""
    return _risk(load_registry(spark, tables), load_providers(spark, tables))
