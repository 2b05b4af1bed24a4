"""Autoscaling replay: the capacity a table would have had under a target-tracking rule.

For each consumed series (name, metric_name), rows sorted by timestamp (ties by
unit, then statistic) and numbered from 0, with u = whole units per second and
s(x) = x / utilisation * 100:

* row 0: e = s(u[0]);
* rows 1 and 2: e = the warm-up estimate (5);
* row i >= 3: scale out to s(max(u[i-2], u[i-1])) when s(min(u[i-2], u[i-1]))
  reaches the previous estimate, else keep the previous estimate;
* row i >= 60: when no estimate fell in the last 59 steps, scale in to
  s(max(u[i-15 .. i-1])) if that is lower.

Everything that is not recursive -- position, units per second and the trailing
minimum and maxima -- is computed by Spark window functions. Only the
recursion runs in Python, in grouped-map passes that stream rows in Arrow
batches and carry three numbers of state from row to row.

The unit of parallel work is a chunk of a series. A series of ordinary length
is one chunk. A series with more rows than `replay_split_rows` (or than a
share of all rows, so that at most `MAX_SPLIT_SERIES` series are split) is cut
into time chunks holding about `replay_chunk_rows` rows each (at most
`replay_chunk_seconds` long, and shorter where rows are dense), so one very large series does not land in one
task:

1. every chunk but a series' last is summarised as a transfer -- its exit
   state for every possible entry state (see `chunk_state`);
2. per series, the transfers are composed in order, a few rows per chunk,
   giving each chunk its exact entry state;
3. every chunk is replayed from its entry state, all in parallel.

Whether any series is that long is checked first (a count, then one small
aggregate); when none is, series are replayed whole after one shuffle on the
series key. Otherwise the rows are shuffled once, on (series, chunk),
numbered, and checkpointed; the chunk table, the transfers and the replay all
read that copy with its partitioning. A chunk's first fifteen rows take their
trailing rates from the last fifteen rows before the chunk, carried over as a
small per-chunk array. The result is identical to a sequential replay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capcost import config as C
from capcost import schemas
from capcost import session as S
from capcost.functions import columns as X
from capcost.operators import chunk_state as CS

SERIES = ["name", "metric_name"]
ORDER = ["timestamp", "unit", "statistic"]

# Which rule decided a row's estimate.
BRANCHES = ("first", "warmup", "scale_out", "carry", "scale_in")
FIRST, WARMUP, SCALE_OUT, CARRY, SCALE_IN = range(5)


def consumed_rows(metrics: DataFrame) -> DataFrame:
    """Consumed rows with a unit; repeated rows are kept, each is a replay step."""
    return metrics.where(X.is_consumed("metric_name") & F.col("unit").isNotNull())


def series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy(*ORDER)


def normalised_units(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Consumed minute sums with whole units per second (`unitps`)."""
    return consumed_rows(metrics).select(*schemas.METRICS_COLUMNS, X.units_per_second("unit", cfg.period).alias("unitps"))


def trailing_stats(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Per consumed row: position i in its series, unitps, and the min and max of
    the previous two and the max of the previous fifteen unitps (rows, not minutes)."""
    return replay_rows(metrics, cfg).select(
        *schemas.METRICS_COLUMNS, "unitps", "i", "prev2_min", "prev2_max", "prev15_max"
    )


# ---------------------------------------------------------------- chunks of a series

# Fewest rows a chunk is sized for when several targets share the replay.
MIN_CHUNK_ROWS = 2_000

# Most series the replay splits into chunks. The split threshold is at least
# total rows / MAX_SPLIT_SERIES, which bounds the list of split series that is
# broadcast to every task (a few MB at most) while keeping each unsplit series
# to a small share of the rows.
MAX_SPLIT_SERIES = 100_000


def _split_series(rows: DataFrame, cfg: C.CostConfig) -> DataFrame | None:
    """Series too long for one chunk and the length of their chunks in
    microseconds, `width`; None when no series is that long.

    A count settles it when all rows together are too few. Otherwise each
    series is measured in one aggregate, checkpointed, that everything else
    here reads. A series is split above `replay_split_rows`, or total /
    MAX_SPLIT_SERIES where that is more, so at most that many series are.
    The width is the span that holds about `replay_chunk_rows` rows at the
    series' average rate, at least a second and at most `replay_chunk_seconds`."""
    if rows.count() <= cfg.replay_split_rows:
        return None
    S.ensure_checkpoint_dir(rows.sparkSession)
    sizes = rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.unix_micros("timestamp")).alias("_first"),
        F.max(F.unix_micros("timestamp")).alias("_last"),
    ).checkpoint()
    stats = sizes.agg(F.max("rows").alias("longest"), F.sum("rows").alias("total")).first()
    threshold = max(cfg.replay_split_rows, math.ceil((stats["total"] or 0) / MAX_SPLIT_SERIES))
    if (stats["longest"] or 0) <= threshold:
        return None
    span = F.col("_last") - F.col("_first") + F.lit(1)
    width = F.floor(span.cast("double") * F.lit(float(cfg.replay_chunk_rows)) / F.col("rows").cast("double")).cast("long")
    bounded = F.least(F.greatest(width, F.lit(1_000_000)), F.lit(cfg.replay_chunk_seconds * 1_000_000))
    return sizes.where(F.col("rows") > threshold).select(*SERIES, bounded.alias("width"))


def _even_chunks(rows: DataFrame, cfg: C.CostConfig) -> DataFrame:
    """Rows with their `chunk`, named by its start in microseconds; 0 for series without a `width`.

    Chunks start a width apart. One that then holds over twice
    `replay_chunk_rows` rows, as in a burst, is cut again by the time between
    its own first and last row, until none does. Only copies of a single
    timestamp can't be cut."""
    us = F.unix_micros("timestamp")
    rows = rows.withColumn("chunk", F.coalesce(us - F.pmod(us, F.col("width")), F.lit(0)))
    target = cfg.replay_chunk_rows
    while True:
        sizes = rows.where(F.col("width").isNotNull()).groupBy(*SERIES, "chunk").agg(
            F.count(F.lit(1)).alias("_rows"), F.min(us).alias("_first"), F.max(us).alias("_last")
        )
        step = F.ceil((F.col("_last") - F.col("_first") + 1) / F.ceil(F.col("_rows") / target)).alias("_step")
        full = sizes.where((F.col("_rows") > 2 * target) & (F.col("_last") > F.col("_first"))).select(*SERIES, "chunk", "_first", step).checkpoint()
        if full.isEmpty():
            return rows.drop("width")
        within = us - F.pmod(us - F.col("_first"), F.col("_step"))
        rows = rows.join(full, [*SERIES, "chunk"], "left").withColumn("chunk", F.coalesce(within, "chunk")).drop("_first", "_step")


def _context(ctx: str, j: F.Column, width: int) -> F.Column:
    """The last `width - j` values of the array `ctx`: the rows before the
    chunk that fall into a `width`-row trailing window of local row j."""
    need = F.greatest(F.lit(width) - j, F.lit(0))
    return F.slice(F.col(ctx), F.greatest(F.size(ctx) - need + 1, F.lit(1)), need)


def _whole_series_rows(rows: DataFrame, cfg: C.CostConfig) -> DataFrame:
    """Replay rows when no series is split: one chunk per series, one hash
    partitioning on the series key and one sort serving the windows and the
    grouped map."""
    spark = rows.sparkSession
    w = series_window()
    spread = rows.repartition(replay_partitions(spark), *SERIES)
    return spread.select(
        *schemas.METRICS_COLUMNS,
        "unitps",
        F.lit(0).cast("long").alias("chunk"),
        F.lit(0).cast("long").alias("k"),
        (F.row_number().over(w) - 1).alias("j"),
        (F.row_number().over(w) - 1).cast("long").alias("i"),
        F.min("unitps").over(w.rowsBetween(-cfg.scale_out_rows, -1)).alias("prev2_min"),
        F.max("unitps").over(w.rowsBetween(-cfg.scale_out_rows, -1)).alias("prev2_max"),
        F.max("unitps").over(w.rowsBetween(-cfg.scale_in_rows, -1)).alias("prev15_max"),
        F.lit(None).cast("long").alias("next_chunk"),
    )


def _stage(metrics: DataFrame, cfg: C.CostConfig) -> tuple[DataFrame, bool]:
    """Replay rows and whether any series is split into chunks.

    Whether a series is long enough to split is checked first (one small
    aggregate); only then is the chunked plan, with its extra per-chunk
    tables and joins, worth its cost."""
    S.ensure_importable(metrics.sparkSession)
    rows = normalised_units(metrics, cfg)
    split = _split_series(rows, cfg)
    if split is None:
        return _whole_series_rows(rows, cfg), False
    return _chunked_rows(rows, split, cfg), True


def replay_rows(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Consumed rows with unitps, their chunk, position `i` in the series (`k`
    is the chunk's first position, `j` the position within the chunk), the
    trailing rates, and `next_chunk` (null for a series' last chunk)."""
    return _stage(metrics, cfg)[0]


def _chunk_plan(rows: DataFrame, split: DataFrame, cfg: C.CostConfig) -> tuple[DataFrame, DataFrame]:
    """Rows of split series cut into time chunks, numbered within their chunk
    (`j`, chunk size `n`, in-chunk trailing rates), and the per-chunk table:
    size `n`, first position `k`, `next_chunk` and the fifteen rates before
    the chunk (`ctx`)."""
    spark = rows.sparkSession
    w2, w15 = cfg.scale_out_rows, cfg.scale_in_rows
    S.ensure_checkpoint_dir(spark)
    rows = (
        _even_chunks(rows.join(F.broadcast(split), SERIES, "left"), cfg)
        # The one shuffle of the rows; the partition count is fixed on purpose:
        # rows are few bytes but each costs Python time, so adaptive execution
        # must not merge the partitions into a handful of tasks by size.
        .repartition(replay_partitions(spark), *SERIES, "chunk")
    )
    w = Window.partitionBy(*SERIES, "chunk").orderBy(*ORDER)
    local = (
        rows.withColumn("j", F.row_number().over(w) - 1)
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*SERIES, "chunk")))
        .withColumn("in2_min", F.min("unitps").over(w.rowsBetween(-w2, -1)))
        .withColumn("in2_max", F.max("unitps").over(w.rowsBetween(-w2, -1)))
        .withColumn("in15_max", F.max("unitps").over(w.rowsBetween(-w15, -1)))
    )
    # The numbered rows feed the chunk table, the transfers and the replay.
    # A reliable checkpoint computes them once, keeps their partitioning for
    # all three, and cuts the lineage a lost executor would otherwise replay.
    local = local.checkpoint()
    # Per chunk: its size and last fifteen rates; per series, chunk starts and
    # the fifteen rates before each chunk (every chunk has a row, so the
    # fifteen chunks before it hold them).
    tails = (
        local.where(F.col("j") >= F.col("n") - w15)
        .groupBy(*SERIES, "chunk")
        .agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("j", "unitps"))).alias("tail"))
    )
    wc = Window.partitionBy(*SERIES).orderBy("chunk")
    before = F.array_sort(F.collect_list(F.struct("chunk", "tail")).over(wc.rowsBetween(-w15, -1)))
    rates = F.flatten(F.transform(before, lambda c: F.transform(c["tail"], lambda t: t["unitps"])))
    chunks = tails.select(
        *SERIES,
        "chunk",
        F.coalesce(F.sum("n").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("k"),
        F.lead("chunk").over(wc).alias("next_chunk"),
        F.slice(rates, F.greatest(F.size(rates) - w15 + 1, F.lit(1)), w15).alias("ctx"),
        F.col("n"),
    )
    return local, chunks


def _chunked_rows(rows: DataFrame, split: DataFrame, cfg: C.CostConfig) -> DataFrame:
    """Replay rows of series split into time chunks (see the module notes)."""
    w2, w15 = cfg.scale_out_rows, cfg.scale_in_rows
    local, chunks = _chunk_plan(rows, split, cfg)
    j = F.col("j")
    return local.join(chunks.drop("n"), [*SERIES, "chunk"]).select(
        *schemas.METRICS_COLUMNS,
        "unitps",
        "chunk",
        "k",
        "j",
        (F.col("k") + j).alias("i"),
        F.least("in2_min", F.array_min(_context("ctx", j, w2))).alias("prev2_min"),
        F.greatest("in2_max", F.array_max(_context("ctx", j, w2))).alias("prev2_max"),
        F.greatest("in15_max", F.array_max(_context("ctx", j, w15))).alias("prev15_max"),
        "next_chunk",
    )


def trailing_frame_rows(metrics: DataFrame, width: int, cfg: C.CostConfig = C.DEFAULT) -> tuple[DataFrame, list[str]]:
    """Consumed rows with unitps, position `i` and a `context` flag, and the
    keys to window them by, such that a window over those keys ordered by `i`
    whose frame reaches at most `width` rows back sees exactly the rows a
    window over the whole series would. Rows flagged `context` are copies of
    earlier chunks' last rows and are dropped after the window.

    Unsplit series are one chunk and get no copies; in a split series each
    chunk also holds the rows its first `width` rows look back to."""
    S.ensure_importable(metrics.sparkSession)
    rows = normalised_units(metrics, cfg)
    split = _split_series(rows, cfg)
    if split is None:
        spread = rows.repartition(replay_partitions(rows.sparkSession), *SERIES)
        return spread.select("*", F.lit(0).cast("long").alias("chunk"), (F.row_number().over(series_window()) - 1).cast("long").alias("i"),
                             F.lit(False).alias("context")), [*SERIES, "chunk"]
    local, chunks = _chunk_plan(rows, split, cfg)
    # A row is needed by every later chunk starting at most `width` rows after
    # it; every chunk has a row, so only the next `width` chunks can need it.
    wc = Window.partitionBy(*SERIES).orderBy("chunk")
    table = chunks.select(
        *SERIES, "chunk", "k", F.collect_list(F.struct("chunk", "k")).over(wc.rowsBetween(1, width)).alias("after")
    )
    placed = local.join(table, [*SERIES, "chunk"]).withColumn("i", F.col("k") + F.col("j"))
    i = F.col("i")
    targets = F.concat(
        F.array(F.struct(F.col("chunk").alias("chunk"), F.lit(False).alias("context"))),
        F.transform(
            F.filter("after", lambda c: c["k"] - width <= i),
            lambda c: F.struct(c["chunk"].alias("chunk"), F.lit(True).alias("context")),
        ),
    )
    out = placed.select(*schemas.METRICS_COLUMNS, "unitps", "i", F.explode(targets).alias("_to")).select(
        *schemas.METRICS_COLUMNS, "unitps", F.col("_to.chunk").alias("chunk"), "i", F.col("_to.context").alias("context")
    )
    return out.repartition(replay_partitions(rows.sparkSession), *SERIES, "chunk"), [*SERIES, "chunk"]


PIECES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("next_chunk", T.LongType()),
        T.StructField("k", T.LongType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("p_lo", T.DoubleType()),
        T.StructField("p_hi", T.DoubleType()),
        T.StructField("t_lo", T.IntegerType()),
        T.StructField("t_hi", T.IntegerType()),
        T.StructField("follows", T.BooleanType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("from_entry", T.BooleanType()),
        T.StructField("dec", T.LongType()),
    ]
)

ENTRIES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("entry_p", T.ArrayType(T.DoubleType())),
        T.StructField("entry_t", T.ArrayType(T.LongType())),
    ]
)


def _scaled(pdf: pd.DataFrame, column: str, util: np.ndarray) -> np.ndarray:
    """s(x) = x / target * 100 for every row and target (rows x targets)."""
    return pdf[column].to_numpy(dtype=np.float64, na_value=np.nan)[:, None] / util * 100


def chunk_transfers(staged: DataFrame, utilisations: Sequence[int], cfg: C.CostConfig) -> DataFrame:
    """Transfer pieces of every chunk that has a successor, per target index."""
    util = np.asarray(utilisations, dtype=np.float64)
    names = [f.name for f in PIECES.fields]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        if pdf.empty:
            return
        pos = pdf["i"].to_numpy(dtype=np.int64)
        if np.any(np.diff(pos) != 1):
            raise RuntimeError("chunk rows reached the transfer out of order")
        first, lo, hi, cap = (_scaled(pdf, c, util) for c in ("unitps", "prev2_min", "prev2_max", "prev15_max"))
        head = pdf.iloc[0]
        nxt = pdf["next_chunk"].iloc[0]
        out = []
        plist = pos.tolist()
        for t in range(len(util)):
            for piece in CS.transfer(plist, first[:, t].tolist(), lo[:, t].tolist(), hi[:, t].tolist(),
                                     cap[:, t].tolist(), cfg.warmup_units, cfg.cooldown_rows):
                out.append((head["name"], head["metric_name"], int(head["chunk"]), int(nxt), int(pos[0]), t, *piece))
        yield pd.DataFrame(out, columns=names)

    todo = staged.where(F.col("next_chunk").isNotNull()).sortWithinPartitions(*SERIES, "chunk", "i")
    return todo.groupBy(*SERIES, "chunk").applyInPandas(summarise, PIECES)


def chunk_entries(pieces: DataFrame, targets: int, cfg: C.CostConfig) -> DataFrame:
    """Entry state (estimate, last fall) of every chunk after a series' first,
    per target, by composing the series' transfers in chunk order."""
    cooldown = cfg.cooldown_rows

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chunk", "target"], kind="mergesort")
        out = []
        state: list[tuple[float, int]] | None = None
        for (chunk, nxt, k), part in pdf.groupby(["chunk", "next_chunk", "k"], sort=True):
            if k == 0:
                state = [(math.nan, CS.NO_DECREASE)] * targets
            elif state is None:
                raise RuntimeError("a series' chunks do not start at position 0")
            by_target = {t: list(g.itertuples(index=False, name=None)) for t, g in part.groupby("target")}
            state = [
                CS.apply([row[6:] for row in by_target[t]], int(k), p, tt, cooldown)
                for t, (p, tt) in enumerate(state)
            ]
            out.append((pdf["name"].iloc[0], pdf["metric_name"].iloc[0], int(nxt), [p for p, _ in state], [tt for _, tt in state]))
        return pd.DataFrame(out, columns=[f.name for f in ENTRIES.fields])

    return pieces.groupBy(*SERIES).applyInPandas(compose, ENTRIES)


def _replay_input(metrics: DataFrame, cfg: C.CostConfig, utilisations: Sequence[int]) -> tuple[DataFrame, list[str]]:
    """Replay rows and the key to group them by. In chunks after a series'
    first, the first row carries the chunk's entry state (`entry_p`,
    `entry_t`, per target)."""
    # Each target is summarised and replayed separately in a chunk's task, so
    # chunks hold proportionally fewer rows when several targets are replayed.
    rows_per_chunk = max(cfg.replay_chunk_rows // len(utilisations), MIN_CHUNK_ROWS)
    staged, chunked = _stage(metrics, replace(cfg, replay_chunk_rows=min(rows_per_chunk, cfg.replay_chunk_rows)))
    # Only what the grouped maps read crosses over to Python.
    needed = [*schemas.METRICS_COLUMNS, "unitps", "i", "prev2_min", "prev2_max", "prev15_max"]
    if not chunked:
        return staged.select(*needed), SERIES
    entries = chunk_entries(chunk_transfers(staged, utilisations, cfg), len(utilisations), cfg)
    e = entries.select(
        F.col("name").alias("e_name"), F.col("metric_name").alias("e_metric"), F.col("chunk").alias("e_chunk"), "entry_p", "entry_t"
    )
    on = (
        (F.col("name") == F.col("e_name"))
        & (F.col("metric_name") == F.col("e_metric"))
        & (F.col("chunk") == F.col("e_chunk"))
        & (F.col("j") == 0)
    )
    # Joins keep the partitioning but not necessarily the row order (adaptive
    # execution may build a hash table of either side), so the rows are put
    # in position order again; the grouped maps read them in this order.
    joined = staged.join(e, on, "left").select(*needed, "chunk", "entry_p", "entry_t")
    return joined.sortWithinPartitions(*SERIES, "chunk", "i"), [*SERIES, "chunk"]


# ---------------------------------------------------------------- the replay


def _replay_batches(
    batches: Iterator[pd.DataFrame], utilisations: Sequence[int], cfg: C.CostConfig
) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Run the recursion over one chunk of a series (the whole series when it
    is not split), batch by batch, from the chunk's entry state.

    Yields each input batch with its estimates (shape rows x targets), the
    previous row's estimates (NaN at row 0) and the rule that decided each estimate. With several targets the state is a vector
    and every step is a vectorised numpy operation across targets.
    """
    util = np.asarray(utilisations, dtype=np.float64)
    k = len(util)
    cooldown = cfg.cooldown_rows
    warm = cfg.warmup_units
    prev = np.full(k, np.nan)
    last_dec = np.full(k, CS.NO_DECREASE, dtype=np.int64)
    expected = None
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        pos = pdf["i"].to_numpy(dtype=np.int64)
        if expected is None:
            # A chunk after a series' first starts from the state composed for it.
            expected = int(pos[0])
            if expected != 0:
                if "entry_p" not in pdf.columns:
                    raise RuntimeError("a chunk reached the replay without its entry state")
                entry_p, entry_t = pdf["entry_p"].iloc[0], pdf["entry_t"].iloc[0]
                if entry_p is None or len(entry_p) != k:
                    raise RuntimeError("a chunk reached the replay without its entry state")
                prev = np.asarray(entry_p, dtype=np.float64).copy()
                last_dec = np.asarray(entry_t, dtype=np.int64).copy()
        if pos[0] != expected or (n > 1 and not np.all(np.diff(pos) == 1)):
            raise RuntimeError("series rows reached the replay out of order")
        expected = int(pos[-1]) + 1
        # s(x) = x / target * 100, computed for every row and target at once.
        first, lo, hi, cap = (_scaled(pdf, c, util) for c in ("unitps", "prev2_min", "prev2_max", "prev15_max"))
        est = np.empty((n, k))
        before = np.empty((n, k))
        rule = np.empty((n, k), dtype=np.int8)
        if k == 1:
            _replay_scalar(pos.tolist(), first[:, 0].tolist(), lo[:, 0].tolist(), hi[:, 0].tolist(),
                           cap[:, 0].tolist(), prev, last_dec, est, before, rule, warm, cooldown)
        else:
            for r in range(n):
                i = pos[r]
                if i == 0:
                    e = first[r].copy()
                    rule[r] = FIRST
                elif i <= 2:
                    e = np.full(k, warm)
                    rule[r] = WARMUP
                else:
                    out = lo[r] >= prev
                    e = np.where(out, hi[r], prev)
                    rule[r] = np.where(out, SCALE_OUT, CARRY)
                    if i >= cooldown:
                        cut = (last_dec < i - (cooldown - 1)) & (cap[r] < e)
                        e = np.where(cut, cap[r], e)
                        rule[r] = np.where(cut, SCALE_IN, rule[r])
                if i >= 1:
                    last_dec = np.where(e < prev, i, last_dec)
                before[r] = prev
                prev = e
                est[r] = e
        yield pdf, est, before, rule


def _replay_scalar(pos, first, lo, hi, cap, prev_arr, last_dec_arr, est, before, rule, warm, cooldown):
    """Single-target recursion as a plain Python loop over lists (the hot path)."""
    prev = float(prev_arr[0])
    last_dec = int(last_dec_arr[0])
    window = cooldown - 1
    for r, i in enumerate(pos):
        if i == 0:
            e = first[r]
            b = FIRST
        elif i <= 2:
            e = warm
            b = WARMUP
        else:
            if lo[r] >= prev:
                e = hi[r]
                b = SCALE_OUT
            else:
                e = prev
                b = CARRY
            if i >= cooldown and last_dec < i - window and cap[r] < e:
                e = cap[r]
                b = SCALE_IN
        if i >= 1 and e < prev:
            last_dec = i
        before[r, 0] = prev
        prev = e
        est[r, 0] = e
        rule[r, 0] = b
    prev_arr[0] = prev
    last_dec_arr[0] = last_dec


ESTIMATE_OUTPUT = schemas.ESTIMATE
BRANCH_OUTPUT = T.StructType(
    schemas.ESTIMATE.fields
    + [
        T.StructField("i", T.LongType()),
        T.StructField("prev_estunit", T.DoubleType()),
        T.StructField("prev2_min", T.LongType()),
        T.StructField("prev2_max", T.LongType()),
        T.StructField("branch", T.StringType()),
    ]
)


def replay_partitions(spark) -> int:
    """Partitions of the replay: the session's shuffle partitions, at least the
    cluster's cores. The count is fixed on purpose: the rows are few bytes but
    each costs Python time, so adaptive execution must not merge the partitions
    into a handful of tasks by size."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def estimate_capacity(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """One row per consumed row with a unit: its five columns, unitps and estunit."""
    utilisation = cfg.utilisation

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, est, _, _ in _replay_batches(batches, (utilisation,), cfg):
            yield pdf[schemas.ESTIMATE_COLUMNS[:-1]].assign(estunit=est[:, 0])

    staged, keys = _replay_input(metrics, cfg, (utilisation,))
    return staged.groupBy(*keys).applyInPandas(replay, ESTIMATE_OUTPUT)


def estimate_with_branches(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Estimate rows with their position and the rule that decided each estimate."""
    utilisation = cfg.utilisation
    names = np.array(BRANCHES, dtype=object)

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, est, before, rule in _replay_batches(batches, (utilisation,), cfg):
            yield pdf[schemas.ESTIMATE_COLUMNS[:-1] + ["i", "prev2_min", "prev2_max"]].assign(
                estunit=est[:, 0], prev_estunit=before[:, 0], branch=names[rule[:, 0]]
            )[[f.name for f in BRANCH_OUTPUT.fields]]

    staged, keys = _replay_input(metrics, cfg, (utilisation,))
    return staged.groupBy(*keys).applyInPandas(replay, BRANCH_OUTPUT)


def estimate_for_targets(metrics: DataFrame, targets: Sequence[int], cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Estimate rows for several utilisation targets in one replay: one output
    row per input row and target, with an integer `target` column."""
    targets = [int(t) for t in targets]
    out = T.StructType([T.StructField("target", T.IntegerType())] + schemas.ESTIMATE.fields)
    tarr = np.asarray(targets, dtype=np.int32)

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base_cols = schemas.ESTIMATE_COLUMNS[:-1]
        for pdf, est, _, _ in _replay_batches(batches, targets, cfg):
            n = len(pdf)
            rep = pdf[base_cols].loc[pdf.index.repeat(len(tarr))].reset_index(drop=True)
            rep.insert(0, "target", np.tile(tarr, n))
            rep["estunit"] = est.reshape(-1)
            yield rep

    staged, keys = _replay_input(metrics, cfg, targets)
    return staged.groupBy(*keys).applyInPandas(replay, out)


def utilisation_target_search(
    metrics: DataFrame, targets: Sequence[int] = tuple(range(10, 101)), cfg: C.CostConfig = C.DEFAULT
) -> DataFrame:
    """Per series, the highest target whose replayed capacity covers unitps on
    every row from position 3 on, and how many rows the configured target leaves uncovered."""
    targets = [int(t) for t in targets]
    partial = T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("metric_name", T.StringType()),
            T.StructField("target", T.IntegerType()),
            T.StructField("short_rows", T.LongType()),
        ]
    )
    tarr = np.asarray(targets, dtype=np.int32)

    def count_short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Per chunk and target: rows whose replayed capacity is below unitps.
        short_rows = np.zeros(len(targets), dtype=np.int64)
        name = metric = None
        for pdf, est, _, _ in _replay_batches(batches, targets, cfg):
            name, metric = pdf["name"].iloc[0], pdf["metric_name"].iloc[0]
            late = pdf["i"].to_numpy() >= 3
            short_rows += (est[late] < pdf["unitps"].to_numpy(dtype=np.float64)[late][:, None]).sum(axis=0)
        if name is not None:
            yield pd.DataFrame({"name": name, "metric_name": metric, "target": tarr, "short_rows": short_rows})

    staged, keys = _replay_input(metrics, cfg, targets)
    per_target = (
        staged.groupBy(*keys)
        .applyInPandas(count_short, partial)
        .groupBy(*SERIES, "target")
        .agg(F.sum("short_rows").alias("short_rows"))
    )
    return per_target.groupBy(*SERIES).agg(
        F.max(F.when(F.col("short_rows") == 0, F.col("target"))).cast("int").alias("best_target"),
        F.coalesce(F.sum(F.when(F.col("target") == cfg.utilisation, F.col("short_rows"))), F.lit(0)).cast("long").alias("uncovered_rows"),
    )


# ---------------------------------------------------------------- views over the estimate


def estimator_branches(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Per series, how many rows each rule of the replay decided."""
    return estimate_with_branches(metrics, cfg).groupBy("name", "metric_name", "branch").agg(F.count(F.lit(1)).alias("rows"))


def scale_in_events(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Rows whose estimate is below the previous row's estimate in the series."""
    return (
        estimate_with_branches(metrics, cfg)
        .where(F.col("estunit") < F.col("prev_estunit"))
        .select(
            "name",
            "metric_name",
            "timestamp",
            "i",
            "estunit",
            "prev_estunit",
            (F.col("prev_estunit") - F.col("estunit")).alias("drop"),
        )
    )


def scale_out_events(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Rows whose estimate the scale-out rule decided, with the two trailing
    rates that triggered it and how far the estimate rose; these explain the
    peaks of the replayed capacity."""
    return (
        estimate_with_branches(metrics, cfg)
        .where(F.col("branch") == "scale_out")
        .select(
            "name",
            "metric_name",
            "timestamp",
            "i",
            F.col("prev2_min").alias("rate_min"),
            F.col("prev2_max").alias("rate_max"),
            "prev_estunit",
            "estunit",
            (F.col("estunit") - F.col("prev_estunit")).alias("rise"),
        )
    )
