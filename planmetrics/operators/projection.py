"""Age indicators of the coming years if nobody joins and people leave at today's rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators import indicators as I
from planmetrics.operators.current_state import registry_current_state


def _age_group(age: Column) -> Column:
    """0 up to 14 years, 1 up to 59, 2 from 60 on."""
    return F.when(age < C.WORKING_MIN_AGE, 0).when(age < C.ELDERLY_MIN_AGE, 1).otherwise(2)


def ageing_projection(ben: DataFrame, first_year: int = 2024, years: int = 10) -> DataFrame:
    """Expected beneficiaries and age indicators per operator, from ``first_year`` to ``years`` later.

    An age group's leaving rate is its share of cancelled current records. A
    person counts with the chance of still being insured, which shrinks each year
    by the rate of the group he or she is then in. People are counted per operator
    and birth year first; the driver gets three rates.
    """
    people = registry_current_state(ben).where(F.col("birth_year").isNotNull()).groupBy("operator_id", "birth_year").agg(
        F.count("*").alias("n"), F.count_if("active").alias("active")).checkpoint()
    groups = people.groupBy(_age_group(first_year - F.col("birth_year")).alias("age_group")).agg((1 - F.sum("active") / F.sum("n")).alias("leaving"))
    rates = {r.age_group: r.leaving for r in groups.collect()}
    stay = F.array(*[F.lit(1 - rates.get(group, 0.0)) for group in range(3)])

    def weight(year: Column) -> Column:
        before = F.slice(F.sequence(F.lit(first_year), F.lit(first_year + years)), 1, year - first_year)
        return F.aggregate(before, F.lit(1.0), lambda w, y: w * F.get(stay, _age_group(y - F.col("birth_year"))))

    active = people.where("operator_id is not null and active > 0")
    yearly = active.withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(first_year + years))))
    yearly = yearly.select("operator_id", "year", (F.col("year") - F.col("birth_year")).alias("age"), (F.col("active") * weight(F.col("year"))).alias("people"))
    total = lambda kept: F.sum(F.when(kept, F.col("people")).otherwise(0.0))
    counts = yearly.groupBy("operator_id", "year").agg(
        F.sum("people").alias("beneficiary_count"), total(C.young(F.col("age"))).alias("young_count"),
        total(C.elderly(F.col("age"))).alias("elderly_count"), total(C.working_age(F.col("age"))).alias("working_age_count"))
    return counts.select(
        "operator_id", "year", F.col("beneficiary_count").alias("beneficiaries"),
        I.elderly_pct().alias("elderly_pct"), I.dependency_ratio().alias("dependency_ratio"), I.ageing_index().alias("ageing_index"))
