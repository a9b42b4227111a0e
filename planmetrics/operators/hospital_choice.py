"""Choices among hospital networks: the nearest plan of another operator, and the fewest hospitals that serve everyone."""

from __future__ import annotations

import heapq
import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators.network import served_groups
from planmetrics.operators.ranking import global_positions
from planmetrics.sources.workspace import checkpoint_root

_ROWS_PER_SUM = 10_000
_PAIRS_AT_ONCE = 2_000_000
_STEPS = 32


def _plans(prov: DataFrame) -> DataFrame:
    """Plans with hospitals, each a number, and a readable operator (the most frequent one of their rows, ties to the smallest)."""
    numbers = global_positions(prov.select("cd_cnes").where("cd_cnes IS NOT NULL").distinct(), [F.col("cd_cnes")], "number")
    rows = prov.select(F.col("id_plano").alias("plan_id"), C.operator_code().alias("operator_id"), "cd_cnes").where("plan_id IS NOT NULL")
    counts = rows.where("operator_id IS NOT NULL").groupBy("plan_id", "operator_id").agg((-F.count("*")).alias("neg_n"))
    operators = counts.groupBy("plan_id").agg(F.min(F.struct("neg_n", "operator_id"))["operator_id"].alias("operator_id"))
    numbered = rows.join(numbers, "cd_cnes").groupBy("plan_id")
    return operators.join(numbered.agg(F.array_sort(F.collect_set(F.col("number").cast("int"))).alias("hospitals")), "plan_id")


def _of_another(operator_id: str) -> Column:
    """The smallest plan in ``first_two`` that is not of this operator."""
    return F.get(F.filter("first_two", lambda p: p["operator_id"] != F.col(operator_id)), F.lit(0))


def _flat(hospitals: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All hospitals of a column of lists, and the row of each."""
    lists = hospitals.combine_chunks()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _nearest(lone: pa.Table, others: pa.Table) -> pa.Table:
    """For every network in ``lone``, the plan in ``others`` of another operator that shares the most hospitals with it, if any does."""
    others = others.sort_by([("size", "ascending"), ("plan_id", "ascending")])  # of equal counts, the first is the best
    hospital, plan = _flat(others["hospitals"])
    order = np.argsort(hospital, kind="stable")
    hospital, plan = hospital[order], plan[order]
    wanted, row = _flat(lone["hospitals"])
    first, last = np.searchsorted(hospital, wanted, "left"), np.searchsorted(hospital, wanted, "right")
    own, operator, many = lone["own"].to_numpy(), others["operator_id"].to_numpy(), max(len(others), 1)
    so_far = np.concatenate([[0], np.cumsum(last - first)])[np.searchsorted(row, np.arange(len(lone) + 1))]
    rows, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    start = 0
    while start < len(lone):
        end = max(start + 1, int(np.searchsorted(so_far, so_far[start] + _PAIRS_AT_ONCE, "right")) - 1)
        part = slice(*np.searchsorted(row, [start, end]))
        n = (last - first)[part]
        other = plan[np.repeat(first[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        one = np.repeat(row[part], n)
        pairs = np.sort((one * many + other)[own[one] != operator[other]])
        at = np.flatnonzero(np.diff(pairs, prepend=-1))
        count, (one, other) = np.diff(at, append=len(pairs)), np.divmod(pairs[at], many)
        begins = np.flatnonzero(np.diff(one, prepend=-1))
        if len(begins):
            rows.append(one[begins])
            scores.append(np.maximum.reduceat(count * many + (many - 1 - other), begins))
        start = end
    shared, back = np.divmod(np.concatenate(scores), many)
    best = others.select(["size", "plan_id", "operator_id"]).take(many - 1 - back)
    return best.add_column(0, "n", pa.array(shared)).add_column(0, "network", lone["network"].take(np.concatenate(rows)))


def plan_substitutes(prov: DataFrame, at_once: int = 400_000) -> DataFrame:
    """For every plan, the plan of another operator that shares the most hospitals with it.

    Ties go to the plan with fewer hospitals, then to the smallest id. Plans
    with equal hospitals are one network, for which two plans are enough to
    remember: the smallest, and the smallest of another operator. A network of
    several operators has its substitutes within; only the others are compared
    with all networks, block by block. A task counts the hospitals that two
    blocks share and returns one plan per network, so pairs of networks are
    never stored. Twice as many networks make blocks, and what each task
    holds, 1.4 times as large; up to ``at_once`` hospitals of all networks are one block.
    """
    checkpoint_root(prov.sparkSession)
    plans = _plans(prov)
    smallest = plans.groupBy("hospitals", "operator_id").agg(F.min("plan_id").alias("plan_id"))
    networks = smallest.groupBy("hospitals").agg(F.slice(F.array_sort(F.collect_list(F.struct("plan_id", "operator_id"))), 1, 2).alias("first_two"))
    networks = networks.select("hospitals", "first_two", F.col("first_two")[0]["plan_id"].alias("network")).checkpoint()
    blocks = math.ceil(math.sqrt((networks.agg(F.sum(F.size("hospitals"))).first()[0] or 1) / at_once))
    block, every = F.pmod(F.xxhash64("network"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    lone = networks.where(F.size("first_two") == 1).select(block.alias("a"), every.alias("b"), "network", F.col("first_two")[0]["operator_id"].alias("own"), "hospitals")
    others = networks.select(every.alias("a"), block.alias("b"), F.size("hospitals").alias("size"), "hospitals", "first_two")
    others = others.select("a", "b", "size", "hospitals", F.inline("first_two"))
    shared = lone.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInArrow(_nearest, "network long, n long, size int, plan_id long, operator_id int")
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), "size", F.struct("plan_id", "operator_id").alias("plan"))).alias("best")
    best = shared.groupBy("network").agg(best).checkpoint()
    found = plans.join(networks, "hospitals").join(best, "network", "left").withColumn("within", _of_another("operator_id"))
    size = F.size("hospitals").cast("long")
    found = found.select(
        "plan_id",
        "operator_id",
        size.alias("hospitals"),
        F.coalesce("within", "best.plan").alias("substitute"),
        F.when(F.col("within").isNotNull(), size).otherwise(-F.col("best.neg_n")).alias("shared_hospitals"),
    )
    return found.where("substitute IS NOT NULL").select(
        "plan_id",
        "operator_id",
        "hospitals",
        F.col("substitute.plan_id").alias("substitute_plan_id"),
        F.col("substitute.operator_id").alias("substitute_operator_id"),
        "shared_hospitals",
        C.percent("shared_hospitals", "hospitals").alias("kept_pct"),
    )


def _choose(rows: pd.DataFrame, least: int = 1) -> pd.DataFrame:
    """Hospitals in the order of the people they add, until none adds ``least``."""
    rows = rows.sort_values("people", kind="stable")
    hospital, codes = pd.factorize(rows.cd_cnes)
    first = np.flatnonzero(np.diff(rows.people.to_numpy(), prepend=-1))
    groups = np.split(hospital, first[1:])
    count = rows.n.to_numpy()[first]
    gain = np.bincount(hospital, rows.n, len(codes)).astype(np.int64)
    group_of_row = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    by_hospital = np.split(group_of_row[np.argsort(hospital, kind="stable")], np.cumsum(np.bincount(hospital))[:-1])
    waiting, served, chosen = [(-g, c, i) for i, (g, c) in enumerate(zip(gain.tolist(), codes)) if g >= least], np.zeros(len(groups), bool), []
    heapq.heapify(waiting)
    while waiting:
        known, code, i = heapq.heappop(waiting)
        if gain[i] < -known:  # others serve some of them by now
            if gain[i] >= least:
                heapq.heappush(waiting, (-int(gain[i]), code, i))
            continue
        chosen.append((code, -known))
        for g in by_hospital[i]:
            if not served[g]:
                served[g] = True
                gain[groups[g]] -= count[g]
    return pd.DataFrame(chosen, columns=["cd_cnes", "newly_served"])


def _least_gain(gains: DataFrame, at_once: int) -> int:
    """The smallest number of people such that the hospitals adding as many have at most ``at_once`` pairs in all; 0 if there is none.

    Numbers are tried in steps of about 3%, so that few rows tell.
    """
    step = F.floor(F.log(-F.col("neg_n")) * _STEPS)
    steps = gains.groupBy(step.alias("step")).agg(F.sum("pairs").alias("pairs"), F.max("neg_n").alias("neg_n")).orderBy(F.desc("step")).collect()
    least = 0
    for (_, _, neg_n), pairs in zip(steps, itertools.accumulate(r.pairs for r in steps)):
        if pairs > at_once:
            break
        least = -neg_n
    return least


def smallest_hospital_cover(ben: DataFrame, prov: DataFrame, at_once: int = 2_000_000) -> DataFrame:
    """Hospitals that together serve all active beneficiaries, each the one that adds the most people to those before it.

    People with the same hospitals are one group. While there are more than
    ``at_once`` pairs of a group and a hospital, one task gets the pairs of the
    hospitals that add the most, as many as it can hold, and chooses among them
    as long as each adds more than any other hospital could. If even the first
    of them are too many, every hospital that comes before all others of each of
    its groups is chosen at once: no other choice can change what it adds. The
    pairs left then fit a single task. All ways choose the same hospitals, and
    what they add never rises, so sorting by it gives the order of choice.
    """
    checkpoint_root(ben.sparkSession)
    groups = served_groups(ben, prov).groupBy(F.array_sort("hospitals").alias("hospitals")).agg(F.sum("n").alias("n"))
    groups = groups.withColumn("people", F.monotonically_increasing_id())
    left, chosen = groups.select("people", "n", F.explode("hospitals").alias("cd_cnes")).checkpoint(), []
    while left.count() > at_once:
        gains = left.groupBy("cd_cnes").agg((-F.sum("n")).alias("neg_n"), F.count("*").alias("pairs")).checkpoint()
        least = _least_gain(gains, at_once)
        if least:
            among = left.join(gains.where(F.col("neg_n") <= -least), "cd_cnes", "left_semi")
            chosen.append(among.groupBy().applyInPandas(lambda rows: _choose(rows, least), "cd_cnes string, newly_served long").checkpoint())
        else:
            ranked = left.join(gains, "cd_cnes").select("people", F.struct("neg_n", "cd_cnes").alias("rank"))
            best = ranked.groupBy("people").agg(F.min("rank").alias("best"))
            before_all = ranked.join(best, "people").groupBy("rank").agg(F.bool_and(F.col("rank") == F.col("best")).alias("first")).where("first")
            chosen.append(before_all.select("rank.cd_cnes", (-F.col("rank.neg_n")).alias("newly_served")).checkpoint())
        served = left.join(chosen[-1], "cd_cnes", "left_semi").select("people").distinct()
        left = left.join(served, "people", "left_anti").checkpoint()
    rows = left.groupBy().applyInPandas(lambda rows: _choose(rows), "cd_cnes string, newly_served long")
    for part in chosen:
        rows = rows.unionByName(part)
    rows = global_positions(rows, [F.desc("newly_served"), F.asc("cd_cnes")]).withColumn("_part", F.floor(F.col("position") / _ROWS_PER_SUM))
    # Running sums within parts, and of whole parts.
    sums = rows.groupBy("_part").agg(F.sum("newly_served").alias("_sum"))
    parts = Window.orderBy("_part")
    sums = sums.select("_part", (F.sum("_sum").over(parts) - F.col("_sum")).alias("_before"), F.sum("_sum").over(Window.partitionBy()).alias("_all"))
    so_far = F.sum("newly_served").over(Window.partitionBy("_part").orderBy("position")) + F.col("_before")
    return rows.join(sums, "_part").select(F.col("position").cast("int"), "cd_cnes", "newly_served", C.percent(so_far, F.col("_all")).alias("served_pct"))
