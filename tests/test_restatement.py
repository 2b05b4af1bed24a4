"""Stored costs after a delivery, against pricing everything again."""

from __future__ import annotations

from capcost import jobs
from capcost.operators import cost
from compare import spark_pdf


def files_by_day(folder) -> dict[str, set[str]]:
    return {day.name: {file.name for file in day.rglob("*.parquet")} for day in folder.glob("day=*")}


def test_restatement_job(spark, tiny):
    changes = spark_pdf(jobs.cost_restatement(spark, tiny))
    assert len(changes) > 0 and not changes.duplicated(["name", "metric_name", "timestamp"]).any()
