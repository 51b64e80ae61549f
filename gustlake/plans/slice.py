"""The shortest useful path through the pipeline: which entities strayed on which day.

Parse and validate, drop every row a rule rejects, keep the latest copy of
each entity-hour, take each entity's daily mean of the readings it has, and
score the daily means against the farm. No imputation, gaps or tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.operators import anomaly, summary
from gustlake.plans.silver import SilverBuild
from gustlake.spec import FeedSpec


def strayed_slice(raw: DataFrame, roster: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every scored entity-day with its farm statistics, z-score and flag."""
    winners = SilverBuild(raw, roster, spec).winners
    readings = winners.where(F.col("power_output_original").isNotNull()).select(
        spec.time, spec.entity, F.col("power_output_original").alias("power_output")
    )
    stats = summary.window_power_stats(readings, spec)
    return anomaly.power_anomalies(stats, spec)
