"""The summary and anomaly layer over the three silver tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gustlake.operators import anomaly, summary
from gustlake.spec import FeedSpec

SUMMARY_TABLE = "turbine_power_summary_24h"
ANOMALY_TABLE = "turbine_power_anomalies_24h"


@dataclass(frozen=True)
class GoldOutputs:
    summary: DataFrame
    anomalies: DataFrame


def build_summary(measurements, rejects, gaps, spec: FeedSpec, hours: int | None = None) -> DataFrame:
    aligned = summary.aligned_window_stats(measurements, rejects, gaps, spec, hours)
    return summary.power_summary(aligned, spec, hours)


def build_gold(
    measurements: DataFrame,
    rejects: DataFrame,
    gaps: DataFrame,
    spec: FeedSpec,
    hours: int | None = None,
    sigma: float | None = None,
) -> GoldOutputs:
    summ = build_summary(measurements, rejects, gaps, spec, hours)
    return GoldOutputs(summ, anomaly.power_anomalies(summ, spec, sigma))


def combined(scored: DataFrame, summary_columns: list[str]) -> DataFrame:
    """Summary columns followed by the anomaly columns, from one scored summary."""
    extra = [
        anomaly.FARM_MEAN,
        anomaly.FARM_STD,
        "lower_threshold_mw",
        "upper_threshold_mw",
        "z_score",
        "is_anomaly",
        "evaluation_status",
    ]
    return scored.select(*summary_columns, *extra)
