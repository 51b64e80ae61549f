"""Per-entity statistics over tumbling windows, aligned to the Unix epoch.

The summary needs measurement statistics, reject counts and gap counts on one
set of keys. Rather than three aggregates, a distinct and three joins, the
three inputs are tagged, unioned and aggregated once with conditional
aggregates: a single shuffle on (entity, window), with map-side partial
aggregation so a hot entity's duplicate rejects collapse before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustlake.operators.rules import ERRORS
from gustlake.spec import FeedSpec

KIND = "_kind"
MEASURED, REJECTED, SUPERSEDED, GAP = "measured", "rejected", "superseded", "gap"
STAT_COLUMNS = (
    "min_power_output_mw",
    "max_power_output_mw",
    "avg_power_output_mw",
    "stddev_power_output_mw",
)
COUNT_COLUMNS = ("observed_count", "rejected_count", "superseded_count", "gap_count")


def tumbling(ts: str, hours: int) -> Column:
    """Half-open window struct ``[start, start + hours)``, starts at epoch multiples."""
    return F.window(F.col(ts), f"{hours} hours")


def _keys(spec: FeedSpec, hours: int) -> list[Column]:
    return [tumbling(spec.time, hours).alias("w"), F.col(spec.entity).cast("int").alias(spec.entity)]


def _tagged(measurements, rejects, gaps, spec: FeedSpec, hours: int, power: str) -> DataFrame:
    parts = []
    if measurements is not None:
        parts.append(
            measurements.select(
                *_keys(spec, hours),
                F.lit(MEASURED).alias(KIND),
                F.col(power).cast("double").alias("power"),
            )
        )
    if rejects is not None:
        keyed = rejects.where(F.col(spec.time).isNotNull() & F.col(spec.entity).isNotNull())
        if ERRORS in rejects.columns:
            kind = F.when(F.array_contains(ERRORS, spec.duplicate_code), SUPERSEDED).otherwise(REJECTED)
        else:
            kind = F.lit(REJECTED)
        parts.append(
            keyed.select(*_keys(spec, hours), kind.alias(KIND), F.lit(None).cast("double").alias("power"))
        )
    if gaps is not None:
        parts.append(
            gaps.select(*_keys(spec, hours), F.lit(GAP).alias(KIND), F.lit(None).cast("double").alias("power"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count(kind: str) -> Column:
    return F.count_if(F.col(KIND) == kind).cast("int")


def aligned_window_stats(
    measurements: DataFrame | None,
    rejects: DataFrame | None,
    gaps: DataFrame | None,
    spec: FeedSpec,
    hours: int | None = None,
    power: str = "power_output",
) -> DataFrame:
    """One row per (window, entity) found in any input.

    Counts absent from an input are 0; statistics are NULL without
    measurements; the deviation is the sample one, NULL for a single reading.
    """
    hours = hours or spec.window_hours
    tagged = _tagged(measurements, rejects, gaps, spec, hours, power)
    agg = tagged.groupBy("w", spec.entity).agg(
        _count(MEASURED).alias("observed_count"),
        _count(REJECTED).alias("rejected_count"),
        _count(SUPERSEDED).alias("superseded_count"),
        _count(GAP).alias("gap_count"),
        F.min("power").alias("min_power_output_mw"),
        F.max("power").alias("max_power_output_mw"),
        F.avg("power").alias("avg_power_output_mw"),
        F.stddev_samp("power").alias("stddev_power_output_mw"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        spec.entity,
        *COUNT_COLUMNS,
        *STAT_COLUMNS,
    )


def window_power_stats(measurements: DataFrame, spec: FeedSpec, hours: int | None = None) -> DataFrame:
    stats = aligned_window_stats(measurements, None, None, spec, hours)
    return stats.select("window_start", "window_end", spec.entity, "observed_count", *STAT_COLUMNS)


def window_reject_counts(rejects: DataFrame, spec: FeedSpec, hours: int | None = None) -> DataFrame:
    counts = aligned_window_stats(None, rejects, None, spec, hours)
    return counts.select("window_start", "window_end", spec.entity, "rejected_count", "superseded_count")


def window_gap_counts(gaps: DataFrame, spec: FeedSpec, hours: int | None = None) -> DataFrame:
    counts = aligned_window_stats(None, None, gaps, spec, hours)
    return counts.select("window_start", "window_end", spec.entity, "gap_count")


def power_summary(aligned: DataFrame, spec: FeedSpec, hours: int | None = None) -> DataFrame:
    """Add the constant expected count, completeness and the audit time."""
    hours = hours or spec.window_hours
    expected = hours // spec.cadence_hours
    completeness = F.round(F.col("observed_count") / F.lit(expected) * F.lit(100.0), 2)
    return aligned.select(
        "window_start",
        "window_end",
        spec.entity,
        F.lit(expected).cast("int").alias("expected_count"),
        *COUNT_COLUMNS,
        completeness.alias("completeness_pct"),
        *STAT_COLUMNS,
        F.lit(spec.as_of).cast("timestamp").alias("created_at"),
    )


def roll_up(daily: DataFrame, spec: FeedSpec, hours: int) -> DataFrame:
    """The summary over longer windows, from a summary over windows that divide them.

    Counts, means and deviations of the parts are enough to give those of all
    single readings, so the measurements aren't read again.
    """
    n, mean, spread = F.col("observed_count"), F.col("avg_power_output_mw"), F.col("stddev_power_output_mw")
    squares = F.coalesce((n - 1) * spread * spread, F.lit(0.0)) + n * mean * mean
    total = daily.groupBy(tumbling("window_start", hours).alias("w"), spec.entity).agg(
        *(F.sum(c).cast("int").alias(c) for c in COUNT_COLUMNS),
        F.min("min_power_output_mw").alias("min_power_output_mw"),
        F.max("max_power_output_mw").alias("max_power_output_mw"),
        (F.sum(n * mean) / F.nullif(F.sum(n), F.lit(0))).alias("avg_power_output_mw"),
        F.sum(squares).alias("squares"),
    )
    variance = (F.col("squares") - n * mean * mean) / (n - 1)
    return power_summary(
        total.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "*",
            F.when(n > 1, F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("stddev_power_output_mw"),
        ),
        spec,
        hours,
    )
