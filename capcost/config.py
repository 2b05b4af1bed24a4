"""Prices and tuning knobs of the capacity-cost job.

Every value that decides a result lives here, so a run can be repeated with a
different utilisation target or price list without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass

# The four capacity metrics of a key-value table, as the metrics service names them.
CONSUMED_READ = "ConsumedReadCapacityUnits"
CONSUMED_WRITE = "ConsumedWriteCapacityUnits"
PROVISIONED_READ = "ProvisionedReadCapacityUnits"
PROVISIONED_WRITE = "ProvisionedWriteCapacityUnits"
CONSUMED_METRICS = (CONSUMED_READ, CONSUMED_WRITE)
PROVISIONED_METRICS = (PROVISIONED_READ, PROVISIONED_WRITE)
CAPACITY_METRICS = CONSUMED_METRICS + PROVISIONED_METRICS

# Statistic stored with each metric and the period it is taken over, in seconds.
SUM = "Sum"
AVERAGE = "Average"
CONSUMED_PERIOD_SECONDS = 60
PROVISIONED_PERIOD_SECONDS = 3600

READ = "Read"
WRITE = "Write"
ONDEMAND = "Ondemand"
PROVISIONED = "Provisioned"


@dataclass(frozen=True)
class CostConfig:
    """Rates (dollars) and estimator settings.

    Rates are per unit-hour for provisioned and reserved capacity and per
    million request units for on-demand capacity.
    """

    provisioned_read_rate: float = 1.3e-4
    provisioned_write_rate: float = 6.5e-4
    reserved_read_rate: float = 5.9e-5
    reserved_write_rate: float = 2.99e-4
    ondemand_read_rate: float = 0.25
    ondemand_write_rate: float = 1.25
    # Lowest hourly provisioned level the cost comparison will price.
    minimum_units: float = 5.0
    # Estimate used by the autoscaling replay while it has too little history.
    warmup_units: float = 5.0
    # Target utilisation, percent: capacity = consumption / target * 100.
    utilisation: int = 70
    # Seconds per consumed datapoint; units per second = minute sum / period.
    period: int = 60
    # Row windows of the autoscaling rule: scale out on the last two rates,
    # scale in to the max of the last fifteen, at most once per sixty rows.
    scale_out_rows: int = 2
    scale_in_rows: int = 15
    cooldown_rows: int = 60
    # How the replay is spread over tasks; results do not depend on these.
    # A series with more rows than `replay_split_rows` is replayed in parallel
    # time chunks (aligned to the epoch) sized to hold about
    # `replay_chunk_rows` rows each, at most `replay_chunk_seconds` long.
    replay_split_rows: int = 1_000_000
    replay_chunk_rows: int = 250_000
    replay_chunk_seconds: int = 86_400


DEFAULT = CostConfig()
