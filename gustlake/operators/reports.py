"""Small audit reports over the cleaned and scored tables.

Each is one grouped aggregate with map-side partial aggregation, or a keyed
comparison of two builds; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustlake.operators.impute import lower_median
from gustlake.operators.rules import ERRORS
from gustlake.operators.summary import tumbling
from gustlake.spec import CIRCULAR_MEAN, FeedSpec


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Rejected rows per validation code; a row with two codes counts for each."""
    codes = rejects.select(F.explode(F.array_distinct(ERRORS)).alias("validation_code"))
    return codes.groupBy("validation_code").agg(F.count(F.lit(1)).alias("reject_rows"))


def imputation_counts(measurements: DataFrame, spec: FeedSpec) -> DataFrame:
    """Exactly one row per measure with the number of rows filled in."""
    counts = measurements.agg(
        *(F.count_if(F.col(m.imputed_flag)).alias(m.name) for m in spec.measures)
    )
    pairs = ", ".join(f"'{m.name}', `{m.name}`" for m in spec.measures)
    return counts.selectExpr(f"stack({len(spec.measures)}, {pairs}) AS (measure, imputed_rows)").select(
        "measure", F.col("imputed_rows").cast("bigint")
    )


def evaluation_status_counts(anomalies: DataFrame) -> DataFrame:
    """Rows and flagged rows per evaluation status."""
    return anomalies.groupBy("evaluation_status").agg(
        F.count(F.lit(1)).alias("status_rows"),
        F.count_if(F.col("is_anomaly")).cast("bigint").alias("anomaly_rows"),
    )


def row_accounting(raw: DataFrame, measurements: DataFrame, rejects: DataFrame) -> DataFrame:
    """Raw, measurement and reject rows per source file, in one aggregate."""
    tagged = (
        raw.select("source_file", F.lit(0).alias("_kind"))
        .unionByName(measurements.select("source_file", F.lit(1).alias("_kind")))
        .unionByName(rejects.select("source_file", F.lit(2).alias("_kind")))
    )
    agg = tagged.groupBy("source_file").agg(
        *(F.count_if(F.col("_kind") == k).cast("bigint").alias(n) for k, n in enumerate(("raw_rows", "measurement_rows", "reject_rows")))
    )
    return agg.where(F.col("raw_rows") > 0)


def _differs(a: Column, b: Column, circular: bool, tolerance: float) -> Column:
    """True when two non-NULL values differ by more than ``tolerance`` relative."""
    gap = F.abs(a - b)
    if circular:
        wrapped = F.pmod(gap, F.lit(360.0))
        gap = F.least(wrapped, F.lit(360.0) - wrapped)
    scale = F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | (gap > F.lit(tolerance) * scale)


def restatements(before: DataFrame, after: DataFrame, spec: FeedSpec, tolerance: float = 1e-9) -> DataFrame:
    """Entity-hours that differ between two measurement builds.

    ``added`` only after, ``removed`` only before, ``changed`` when a measure
    moved by more than ``tolerance`` relative (angles modulo 360).
    """
    keys = [spec.time, spec.entity]
    names = [m.name for m in spec.measures]
    a = before.select(*keys, *(F.col(n).alias(f"a_{n}") for n in names), F.lit(True).alias("_in_a"))
    b = after.select(*keys, *(F.col(n).alias(f"b_{n}") for n in names), F.lit(True).alias("_in_b"))
    joined = a.join(b, keys, "full_outer")
    changed = F.lit(False)
    for m in spec.measures:
        changed = changed | _differs(F.col(f"a_{m.name}"), F.col(f"b_{m.name}"), m.fill == CIRCULAR_MEAN, tolerance)
    change = (
        F.when(F.col("_in_a").isNull(), F.lit("added"))
        .when(F.col("_in_b").isNull(), F.lit("removed"))
        .when(F.coalesce(changed, F.lit(False)), F.lit("changed"))
    )
    power = spec.measure("power_output").name
    return joined.select(
        *keys,
        change.alias("change"),
        F.col(f"a_{power}").alias("power_before"),
        F.col(f"b_{power}").alias("power_after"),
    ).where(F.col("change").isNotNull())


def fleet_availability(scored: DataFrame, roster: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per window, how much of the fleet reported and how many turbines strayed.

    ``scored`` is the summary with anomaly columns (one row per entity-window).
    Only roster entities count; a reject-only id outside the roster is left out.
    ``availability_pct`` is measured hours over measured plus missing hours.
    """
    ids = roster.select(F.col(spec.entity).cast("int").alias(spec.entity)).withColumn("_in_roster", F.lit(True))
    fleet = scored.join(ids, spec.entity, "left").where(F.col("_in_roster"))
    agg = fleet.groupBy("window_start", "window_end").agg(
        F.count_if(F.col("observed_count") > 0).cast("bigint").alias("reporting_turbines"),
        F.sum("observed_count").cast("bigint").alias("measured_hours"),
        F.sum("gap_count").cast("bigint").alias("missing_hours"),
        F.count_if(F.col("is_anomaly")).cast("bigint").alias("strayed_turbines"),
    )
    denominator = F.col("measured_hours") + F.col("missing_hours")
    return agg.withColumn(
        "availability_pct",
        F.when(denominator > 0, F.round(F.col("measured_hours") / denominator * F.lit(100.0), 2)),
    )


def resend_profile(parsed: DataFrame, spec: FeedSpec, arrived: str) -> DataFrame:
    """Per entity and source file: how often each reading was sent, and how late.

    ``parsed`` holds every raw row with its parsed time and id, and in
    ``arrived`` the time at which it was loaded, if known.
    """
    hours = lambda micros: micros / F.lit(3.6e9)
    sent = parsed.where(F.col(spec.time).isNotNull() & F.col(spec.entity).isNotNull()).select(
        spec.entity, "source_file", spec.time, F.unix_micros(arrived).alias("at"), F.unix_micros(spec.time).alias("read")
    )
    readings = sent.groupBy(spec.entity, "source_file", spec.time).agg(
        F.count("*").alias("copies"),
        F.count("at").alias("timed"),
        # As doubles: microseconds of millions of late copies go beyond the largest long.
        F.sum((F.col("at") - F.col("read")).cast("double")).alias("delay"),
        F.max(F.col("at") - F.col("read")).alias("longest"),
        (F.max("at") - F.min("at")).alias("resend"),
    )
    return readings.groupBy(spec.entity, "source_file").agg(
        F.count("*").alias("readings"),
        F.sum("copies").alias("copies"),
        F.count_if(F.col("copies") > 1).alias("resent_readings"),
        F.max("copies").alias("max_copies"),
        hours(F.sum("delay") / F.nullif(F.sum("timed"), F.lit(0))).alias("avg_delay_hours"),
        hours(F.max("longest")).alias("max_delay_hours"),
        hours(F.max("resend")).alias("max_resend_hours"),
    )


def curve_performance(measurements: DataFrame, spec: FeedSpec, wind: str = "wind_speed", power: str = "power_output") -> DataFrame:
    """Each entity-day's energy against what the entity's own power curve gives for that day's wind.

    The curve is the lower median power in each band of 1 m/s, over the
    entity's whole history; filled-in values take no part.
    """
    filled = F.col(spec.measure(wind).imputed_flag) | F.col(spec.measure(power).imputed_flag)
    hours = measurements.where(~filled).select(spec.entity, "measurement_date", F.floor(wind).alias("band"), power)
    curve = hours.groupBy(spec.entity, "band").agg(lower_median(power).alias("usual"))
    days = hours.join(curve, [spec.entity, "band"]).groupBy(spec.entity, "measurement_date").agg(
        F.count("*").alias("measured_hours"), F.sum(power).alias("actual_mwh"), F.sum("usual").alias("expected_mwh")
    )
    return days.withColumn("performance_ratio", F.col("actual_mwh") / F.nullif("expected_mwh", F.lit(0.0)))


def sensor_drift(measurements: DataFrame, spec: FeedSpec, measure: str = "wind_speed", hours: int = 168) -> DataFrame:
    """Per window and entity: how far a measure reads above the mean of the other entities in the same file.

    Neighbours have much the same wind, so a lasting difference points to a
    sensor that needs calibration. Filled values don't count, nor do hours in
    which no neighbour reported. A file has few entities, so the groups by file
    and hour are small.
    """
    measured = measurements.where(~F.col(spec.measure(measure).imputed_flag))
    together = Window.partitionBy("source_group_id", spec.time)
    others = F.count("*").over(together) - 1
    peers = (F.sum(measure).over(together) - F.col(measure)) / F.nullif(others, F.lit(0))
    compared = measured.select(spec.entity, spec.time, "source_group_id", measure, peers.alias("peers")).where("peers is not null")
    means = compared.groupBy(tumbling(spec.time, hours).alias("w"), spec.entity, "source_group_id").agg(
        F.count("*").alias("compared_hours"), F.avg(measure).alias("own"), F.avg("peers").alias("peers")
    )
    return means.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        spec.entity,
        "source_group_id",
        "compared_hours",
        F.col("own").alias(f"avg_{measure}"),
        F.col("peers").alias(f"peer_avg_{measure}"),
        (F.col("own") - F.col("peers")).alias("drift_mps"),
    )


def energy_losses(
    measurements: DataFrame, outages: DataFrame, performance: DataFrame, roster: DataFrame, spec: FeedSpec, power: str = "power_output"
) -> DataFrame:
    """Every roster entity's energy made and probably lost, ranked by the loss.

    ``outages`` comes from :func:`gustlake.operators.gaps.outages` and
    ``performance`` from :func:`curve_performance`. A day better than the power
    curve doesn't make up for a worse one. Losses that are equal to the kWh
    share a rank.
    """
    amounts = ("produced_mwh", "outage_mwh", "shortfall_mwh")
    shortfall = F.greatest(F.col("expected_mwh") - F.col("actual_mwh"), F.lit(0.0))
    parts = (
        measurements.select(spec.entity, F.col(power).alias("produced_mwh")),
        outages.select(spec.entity, F.col("lost_energy_mwh").alias("outage_mwh")),
        performance.select(spec.entity, shortfall.alias("shortfall_mwh")),
    )
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = rows.groupBy(spec.entity).agg(*(F.sum(a).alias(a) for a in amounts))
    fleet = roster.select(F.col(spec.entity).cast("int").alias(spec.entity)).join(sums, spec.entity, "left").fillna(0.0, amounts)
    lost = fleet.withColumn("lost_mwh", F.col("outage_mwh") + F.col("shortfall_mwh"))
    # One row per entity is left, so a single task can rank them.
    rank = F.rank().over(Window.orderBy(F.round("lost_mwh", 3).desc())).cast("bigint")
    share = F.col("lost_mwh") / F.nullif(F.col("produced_mwh") + F.col("lost_mwh"), F.lit(0.0))
    return lost.withColumns({"loss_share": share, "loss_rank": rank})
