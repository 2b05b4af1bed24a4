"""Streaming versions of the rollups, the hourly cost and the replay.

Sources are parquet files landing in a folder (or a glob naming one table);
every query is checkpointed, so it can be stopped and started again and
picks up where it left off.

* Redelivered observations are identical rows, including their arrival time.
  Each micro-batch is compared with the stored rows of the days on which its
  own rows arrived, so every observation counts once in whatever order files
  land, and none is dropped for being late.
* Rollups and costs write per-micro-batch partial aggregates through
  `deltas.delta_writer`; readers add the partials up per key. This keeps
  late observations exact without an ever-growing aggregation state.
* The replay brings tables partitioned by day up to date with each micro-batch,
  replaying only what its rows change. Given a bound on lateness it keeps the
  rows within that bound in Spark's state store instead.
"""

from __future__ import annotations

import pickle
import uuid
import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from capcost import config as C
from capcost import schemas
from capcost import session as S
from capcost.functions import columns as X
from capcost.operators import chunk_state as CS
from capcost.operators import estimate as E
from capcost.sources.daily import path_exists
from capcost.streaming.deltas import accept_new, delta_writer


def new_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh checkpoint folder for `name` in the cluster's shared checkpoint folder."""
    return f"{S.checkpoint_dir(spark).rstrip('/')}/capcost-streams/{name}-{uuid.uuid4().hex}"


def stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(df: DataFrame, writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---------------------------------------------------------------- rollups


def _partial_rollup(batch: DataFrame, seconds: int) -> DataFrame:
    return batch.groupBy("metric_name", X.series_name().alias("name"), X.floor_to("ts", seconds).alias("timestamp")).agg(
        F.sum("value").alias("s"), F.count("value").alias("n")
    )


# ---------------------------------------------------------------- hourly cost


# ---------------------------------------------------------------- de-duplicated observations


# ---------------------------------------------------------------- the replay


REPLAY_OUTPUT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("i", T.LongType()),
        T.StructField("statistic", T.StringType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("unit", T.DoubleType()),
        T.StructField("unitps", T.LongType()),
        T.StructField("estunit", T.DoubleType()),
    ]
)
REPLAY_STATE = T.StructType([T.StructField("rows", T.BinaryType())])


def _trailing(u: np.ndarray, start: int, width: int, fn) -> np.ndarray:
    """fn (np.nanmin or np.nanmax) of the `width` values before each position
    from `start` on; NaN where there is none (position 0)."""
    if start >= len(u):
        return np.empty(0)
    padded = np.concatenate([np.full(width, np.nan), np.asarray(u, dtype=np.float64)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)[start:len(u)]
    with np.errstate(invalid="ignore"), warnings.catch_warnings():
        warnings.simplefilter("ignore", RuntimeWarning)
        return fn(windows, axis=1)


def _empty_history() -> dict:
    return {
        "ts": np.empty(0, np.int64), "unit": np.empty(0), "stat": np.empty(0, object), "est": np.empty(0),
        # What is left of rows compacted away: how many, the last rates, the
        # last estimate, where the estimate last fell, and the time before
        # which rows are final.
        "offset": 0, "tail": np.empty(0), "prev": float("nan"), "last_dec": CS.NO_DECREASE, "cut_us": None,
    }


def replay_series(history: dict | None, new: pd.DataFrame, cfg: C.CostConfig) -> tuple[dict, int, int]:
    """Merge new rows into a series' sorted history and recompute the estimates
    from the first position that changed.

    Returns the new history, the first changed position within it, and the
    number of new rows dropped as too late: those before the history's cut,
    whose rows were compacted away (see `compact_history`). Positions in the
    series are `history["offset"]` plus the position within the history."""
    h = history or _empty_history()
    h = {**_empty_history(), **h}
    fresh = new
    late = 0
    if h["cut_us"] is not None:
        keep = new["ts_us"].to_numpy(np.int64) >= h["cut_us"]
        late = int((~keep).sum())
        fresh = new[keep]
    ts = np.concatenate([h["ts"], fresh["ts_us"].to_numpy(np.int64)])
    unit = np.concatenate([h["unit"], fresh["unit"].to_numpy(np.float64)])
    stat = np.concatenate([h["stat"], fresh["statistic"].astype(object).fillna("").to_numpy()])
    is_new = np.concatenate([np.zeros(len(h["ts"]), bool), np.ones(len(fresh), bool)])
    order = np.lexsort((stat.astype(str), unit, ts))
    ts, unit, stat, is_new = ts[order], unit[order], stat[order], is_new[order]
    p = int(np.flatnonzero(is_new)[0]) if is_new.any() else len(ts)
    est = np.empty(len(ts))
    est[:p] = h["est"][:p]
    u = np.round(np.trunc(unit) / cfg.period)
    tail = np.asarray(h["tail"], dtype=np.float64)
    offset = int(h["offset"])
    util = float(cfg.utilisation)

    def s(x) -> np.ndarray:
        return np.asarray(x, dtype=np.float64) / util * 100

    # Trailing windows reach back into the compacted rows through `tail`.
    ext = np.concatenate([tail, u])
    start = len(tail) + p
    first = s(u[p:])
    lo = s(_trailing(ext, start, cfg.scale_out_rows, np.nanmin))
    hi = s(_trailing(ext, start, cfg.scale_out_rows, np.nanmax))
    cap = s(_trailing(ext, start, cfg.scale_in_rows, np.nanmax))
    chain = np.concatenate([[h["prev"]], est[:p]]) if offset else est[:p]
    falls = np.flatnonzero(chain[1:] < chain[:-1]) + 1
    last_dec = int(h["last_dec"])
    if len(falls):
        last_dec = int(falls[-1]) + offset - (1 if offset else 0)
    prev = float(chain[-1]) if len(chain) else float("nan")
    n = len(ts) - p
    out = np.empty((n, 1))
    before = np.empty((n, 1))
    rule = np.empty((n, 1), dtype=np.int8)
    E._replay_scalar(list(range(offset + p, offset + len(ts))), first.tolist(), lo.tolist(), hi.tolist(), cap.tolist(),
                     np.array([prev]), np.array([last_dec], dtype=np.int64), out, before, rule, cfg.warmup_units, cfg.cooldown_rows)
    est[p:] = out[:, 0]
    return {**h, "ts": ts, "unit": unit, "stat": stat, "est": est, "u": u}, p, late


def compact_history(h: dict, cut_us: int, cfg: C.CostConfig) -> dict:
    """Move the rows before `cut_us` (final once the watermark has passed
    them) out of a replayed history into its summary."""
    cut_us = max(cut_us, h["cut_us"] or cut_us)
    m = int(np.searchsorted(h["ts"], cut_us, side="left"))
    if m == 0:
        return {**h, "cut_us": cut_us}
    width = max(cfg.scale_in_rows, cfg.scale_out_rows)
    chain = np.concatenate([[h["prev"]], h["est"][:m]]) if h["offset"] else h["est"][:m]
    falls = np.flatnonzero(chain[1:] < chain[:-1]) + 1
    last_dec = int(falls[-1]) + h["offset"] - (1 if h["offset"] else 0) if len(falls) else int(h["last_dec"])
    return {
        **h,
        "ts": h["ts"][m:], "unit": h["unit"][m:], "stat": h["stat"][m:], "est": h["est"][m:], "u": h["u"][m:],
        "offset": int(h["offset"]) + m,
        "tail": np.concatenate([h["tail"], h["u"][:m]])[-width:],
        "prev": float(h["est"][m - 1]),
        "last_dec": last_dec,
        "cut_us": cut_us,
    }
