"""Streaming queries fed file by file, out of order, stopped and restarted."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from capcost.streaming import queries as Q


def split_into_files(df, folder: str, parts: int, order_by) -> None:
    """Write `df` as `parts` files landing one after another, in the given order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order_by)))
    for k in range(1, parts + 1):
        ranked.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{k:03d}")


def test_compacted_history_stays_small_and_replays_exactly():
    import numpy as np
    import pandas as pd

    from capcost import config as C
    from test_estimator import literal_estimates, spiky

    units = spiky(3000, 21)
    minute = 60_000_000
    rows = pd.DataFrame({"ts_us": np.arange(len(units), dtype=np.int64) * minute, "unit": units, "statistic": "Sum"})
    history, estimates, sizes = None, {}, []
    for start in range(0, len(units), 100):
        history, p, late = Q.replay_series(history, rows.iloc[start:start + 100], C.DEFAULT)
        assert late == 0
        for k in range(p, len(history["ts"])):
            estimates[history["offset"] + k] = history["est"][k]
        # The watermark trails the newest row by two hours.
        history = Q.compact_history(history, int(history["ts"][-1]) - 120 * minute, C.DEFAULT)
        sizes.append(len(history["ts"]))
    assert [estimates[i] for i in range(len(units))] == literal_estimates(units)
    assert max(sizes) <= 121
    # A row behind the cut can no longer be placed; it is dropped and counted.
    _, _, late = Q.replay_series(history, rows.iloc[:1], C.DEFAULT)
    assert late == 1
