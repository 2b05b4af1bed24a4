"""Capacity modes of all base tables and the account's reserved capacity, chosen together.

A reservation is paid every hour whether it is used or not, so capacity that
fits under it costs nothing more: which mode is cheaper for a table depends on
the reservation, and which reservation is cheapest depends on the modes.

The plan is found by local search. What decides it is small: the account's
provisioned capacity per hour and direction. Each pass sends that profile to
all tables, which price their own switch exactly. Those that would save form
batches, each about half of the one before, and the pass adds up how the
account's profile changes with each. The batch that saves most, with the
reservation that is best after it, is switched. Switching a single table that
saves always lowers the cost, so the search goes on until none does.

The tables' hourly capacities are written once and never shuffled again. Their
modes are not stored: a table works them out from the switches so far, whose
profiles travel with each pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capcost import config as C
from capcost import schemas
from capcost import session as S
from capcost.functions import columns as X

#: A switch must save more than this share of the table's on-demand cost. The
#: plan promises twice that share, so rounding can't break the promise.
LEAST_SAVING = 0.005
#: Savings below this many dollars are taken for rounding errors.
LEAST_DOLLARS = 1e-9
#: Passes without a cheaper plan after which only rounding errors can be left.
IDLE_PASSES = 30
#: Batches priced in one pass; the smallest holds about one of 2**BATCHES savers.
BATCHES = 24
#: Tables priced at once in a task.
SLICE_TABLES = 256

STARTS = ("cheaper alone", "all provisioned")


@dataclass(frozen=True)
class Switch:
    """Tables switched in one pass: those that saved under `spare` and fell into the batch."""

    spare: np.ndarray
    seed: int
    batch: int


@dataclass
class Plan:
    """A start, the switches since, and the account's capacity and on-demand cost after them."""

    start: str
    capacity: np.ndarray
    ondemand: float
    switches: list[Switch] = field(default_factory=list)


@dataclass(frozen=True)
class Prices:
    """Hours paid for, and the reserved and normal rates of the two directions (read, write)."""

    hours: int
    reserved: tuple[float, float]
    normal: tuple[float, float]

    def of(self, capacity: np.ndarray) -> tuple[float, tuple[int, int]]:
        """Cheapest cost of hourly capacities (hour by hour, read before write) and its reserved levels."""
        costs, levels = zip(*(self._direction(capacity[d::2], self.reserved[d], self.normal[d]) for d in (0, 1)), strict=True)
        return sum(costs), levels

    def _direction(self, capacity: np.ndarray, reserved: float, normal: float) -> tuple[float, int]:
        # The cost is convex in the level and bends only at the capacities.
        ordered = np.sort(np.maximum(capacity, 0.0))
        above = np.append(np.cumsum(ordered[::-1])[::-1], 0.0)
        levels = np.unique(np.concatenate([[0.0], np.floor(ordered), np.ceil(ordered)]))
        first = np.searchsorted(ordered, levels, "right")
        costs = self.hours * levels * reserved + (above[first] - levels * (len(ordered) - first)) * normal
        return float(costs.min()), int(levels[costs.argmin()])


def _savings(tables: _Tables, provisioned: np.ndarray, spare: np.ndarray, normal: np.ndarray) -> np.ndarray:
    """What switching its mode would save each table; spare is the account's capacity above the reservation."""
    sign = np.where(provisioned, -1.0, 1.0)
    now = spare[tables.slot]
    after = np.maximum(now + sign[tables.row] * tables.units, 0.0)
    paid = np.bincount(tables.row, (after - np.maximum(now, 0.0)) * normal[tables.slot % 2], len(sign))
    return sign * tables.ondemand - paid


def _batches(keys: np.ndarray, seed: int) -> np.ndarray:
    """The smallest batch each table is in: every batch holds about half the tables of the one before."""
    x = (keys.view(np.uint64) ^ np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) | np.uint64(1 << BATCHES)
    return np.log2((x & (~x + np.uint64(1))).astype(np.float64)).astype(np.int64)


class _Tables:
    """Some base tables: their costs, and their capacities as flat arrays of row, slot and units."""

    def __init__(self, part: pa.RecordBatch):
        column = {n: part.column(i) for i, n in enumerate(part.schema.names)}
        self.keys = column["key"].to_numpy()
        self.ondemand = column["ondemandcost"].to_numpy()
        self.alone = column["provisionedcost"].to_numpy()
        self.row = np.repeat(np.arange(len(part)), column["slots"].value_lengths().to_numpy())
        self.slot = column["slots"].flatten().to_numpy()
        self.units = column["units"].flatten().to_numpy()

    def modes(self, plan: Plan, normal: np.ndarray) -> np.ndarray:
        """Whether each table is provisioned under the plan."""
        provisioned = np.ones(len(self.keys), bool) if plan.start == "all provisioned" else self.alone < self.ondemand
        for s in plan.switches:
            provisioned = provisioned ^ (self.saves(provisioned, s.spare, normal) & (_batches(self.keys, s.seed) >= s.batch))
        return provisioned

    def saves(self, provisioned: np.ndarray, spare: np.ndarray, normal: np.ndarray) -> np.ndarray:
        return _savings(self, provisioned, spare, normal) > np.maximum(LEAST_SAVING * self.ondemand, LEAST_DOLLARS)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), SLICE_TABLES):
            yield batch.slice(at, SLICE_TABLES)


def _changes(tables: DataFrame, plan: Plan, spare: np.ndarray | None, seed: int, prices: Prices) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per batch of tables that save: the change of the account's capacities and on-demand cost, and its tables.

    Without spare, batch 0 holds all tables of the plan: what they provision, and what the others cost on-demand.
    """
    normal = np.array(prices.normal)
    slots = len(plan.capacity)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Behind the capacities: on-demand cost and number of tables.
        total = np.zeros((BATCHES + 1, slots + 2))
        for part in _parts(batches):
            t = _Tables(part)
            provisioned = t.modes(plan, normal)
            if spare is None:
                batch, counted = np.zeros(len(part), np.int64), np.ones(len(part), bool)
                sign, ondemand = provisioned.astype(np.float64), np.where(provisioned, 0.0, t.ondemand)
            else:
                batch, counted = _batches(t.keys, seed), t.saves(provisioned, spare, normal)
                sign = np.where(provisioned, -1.0, 1.0) * counted
                ondemand = -sign * t.ondemand
            np.add.at(total, (batch[t.row], t.slot), sign[t.row] * t.units)
            np.add.at(total, (batch, slots), ondemand)
            np.add.at(total, (batch, slots + 1), counted)
        batch, slot = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(batch), pa.array(slot), pa.array(total[batch, slot])], names=["batch", "slot", "change"])

    total = np.zeros((BATCHES + 1, slots + 2))
    # At most BATCHES rows for each hour of the span and direction, however many tables there are.
    for r in tables.mapInArrow(add_up, "batch long, slot long, change double").groupBy("batch", "slot").agg(F.sum("change").alias("change")).collect():
        total[r["batch"], r["slot"]] = r["change"]
    total = np.cumsum(total[::-1], axis=0)[::-1]
    return total[:, :slots], total[:, slots], total[:, slots + 1]


def _searched(tables: DataFrame, start: str, slots: int, prices: Prices) -> tuple[float, Plan]:
    """The cost and plan that the search ends with from a start."""
    plan = Plan(start, np.zeros(slots), 0.0)
    capacity, ondemand, _ = _changes(tables, plan, None, 0, prices)
    plan.capacity, plan.ondemand = capacity[0], float(ondemand[0])
    seed = idle = 0
    while True:
        cost, levels = prices.of(plan.capacity)
        spare = plan.capacity - np.tile(levels, slots // 2)
        seed += 1
        capacity, ondemand, savers = _changes(tables, plan, spare, seed, prices)
        if not savers[0] or idle == IDLE_PASSES:
            return cost + plan.ondemand, plan
        costs = [prices.of(plan.capacity + capacity[b])[0] + plan.ondemand + ondemand[b] if savers[b] else np.inf for b in range(BATCHES + 1)]
        best = int(np.argmin(costs))
        idle += 1
        if costs[best] < cost + plan.ondemand:
            idle = 0
            plan.switches.append(Switch(spare, seed, best))
            plan.capacity, plan.ondemand = plan.capacity + capacity[best], plan.ondemand + float(ondemand[best])


def account_capacity_plan(costs: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """One mode for each base table and one reserved level for each direction, from a cost comparison.

    The account pays the on-demand cost of the tables in that mode and, for
    every hour of the comparison and each direction, the reserved level at its
    rate and what the other tables provision above it at the normal rate. Null
    and negative costs and units count as 0. Each level is a cheapest whole
    number for the modes; no table would save more than 1% of its on-demand
    cost by switching alone. `separatecost` is the cost without a reservation,
    each table in its cheaper mode; the plan never costs more.
    """
    spark = costs.sparkSession
    S.ensure_importable(spark)
    S.ensure_checkpoint_dir(spark)

    def known(column: str) -> F.Column:
        return F.greatest(F.coalesce(F.col(column), F.lit(0.0)), F.lit(0.0))

    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    hourly = (
        costs.groupBy("basetable", hour.alias("hour"), X.direction("metric_name").alias("direction"))
        .agg(*(F.sum(known(c)).alias(c) for c in ("ondemandcost", "provisionedcost", "provisionedunit")))
        .checkpoint()
    )
    span = hourly.agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.count_distinct("hour").alias("hours")).first()
    if not span["hours"]:
        return spark.createDataFrame([], schemas.ACCOUNT_CAPACITY_PLAN)
    slots = 2 * (span["last"] - span["first"] + 1)
    slot = 2 * (F.col("hour") - span["first"]) + F.when(F.col("direction") == C.READ, 0).otherwise(1)
    used = F.collect_list(F.when(F.col("provisionedunit") > 0, F.struct(slot.alias("slot"), "provisionedunit")))
    # A row holds at most two capacities for each hour of the span.
    tables = (
        hourly.groupBy("basetable")
        .agg(F.sum("ondemandcost").alias("ondemandcost"), F.sum("provisionedcost").alias("provisionedcost"), used.alias("used"))
        .select("basetable", F.xxhash64("basetable").alias("key"), "ondemandcost", "provisionedcost",
                F.col("used.slot").alias("slots"), F.col("used.provisionedunit").alias("units"))
        .checkpoint()
    )
    prices = Prices(span["hours"], (cfg.reserved_read_rate, cfg.reserved_write_rate), (cfg.provisioned_read_rate, cfg.provisioned_write_rate))
    cost, plan = min((_searched(tables, start, slots, prices) for start in STARTS), key=lambda found: found[0])
    levels = prices.of(plan.capacity)[1]
    separate = tables.agg(F.sum(F.least("ondemandcost", "provisionedcost"))).first()[0]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            modes = np.where(_Tables(part).modes(plan, np.array(prices.normal)), C.PROVISIONED, C.ONDEMAND)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(modes), part.column(2), part.column(3)],
                                             names=["basetable", "mode", "ondemandcost", "provisionedcost"])

    return tables.mapInArrow(decide, "basetable string, mode string, ondemandcost double, provisionedcost double").select(
        "*",
        F.lit(levels[0]).cast("long").alias("reservedread"),
        F.lit(levels[1]).cast("long").alias("reservedwrite"),
        # Sums in another order may make the same plan a rounding error dearer.
        F.lit(min(cost, separate)).alias("accountcost"),
        F.lit(separate).alias("separatecost"),
    )
