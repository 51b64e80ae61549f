"""Missing entity-hours: the expected grid minus the clean measurements.

The grid is every hour from the farm-wide first to last clean reading, for
every roster entity. Materialising it and anti-joining would shuffle
hours x fleet rows. Instead the measured hours of each entity are marked as
bits of one number for every 64 hours, which tasks combine before they send
them on, and unset bits are the gaps. Entities that never report get the whole
range. The range bounds are two numbers from one global aggregate, computed once.
Outages are runs between an entity's neighbouring readings (``lag``/``lead``).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustlake.functions.text import utc_date
from gustlake.spec import FeedSpec


def _step(spec: FeedSpec) -> Column:
    return F.make_dt_interval(hours=F.lit(spec.cadence_hours))


Bounds = tuple  # (first hour, last hour), both included


def time_bounds(measurements: DataFrame, spec: FeedSpec, bounds: Bounds | None = None) -> tuple[Column, Column]:
    """The range of expected hours: explicit ``bounds``, else the clean readings' range.

    The default is the farm-wide first and last clean reading (NULL when there
    are none). Both come from one global aggregate, run here once: a partial
    min and max per task and two values to the driver. The bounds are used in
    several places of the gap plan, and as scalar subqueries Catalyst would
    scan the measurements once per use. Explicit bounds keep one stray valid
    year from stretching the grid, and skip that scan.
    """
    if bounds is None:
        # As numbers: a Python time would pass through the driver's zone and lose an hour when its clocks change.
        ends = (F.unix_micros(end(spec.time)) for end in (F.min, F.max))
        return tuple(F.timestamp_micros(F.lit(micros).cast("long")) for micros in measurements.agg(*ends).first())
    return F.lit(bounds[0]).cast("timestamp"), F.lit(bounds[1]).cast("timestamp")


def hour_spine(measurements: DataFrame, spec: FeedSpec, bounds: Bounds | None = None) -> DataFrame:
    """Every cadence step from the first to the last clean reading, both included.

    Days are generated first and hours within each day second, so no single
    array spans the whole range.
    """
    lo, hi = time_bounds(measurements, spec, bounds)
    spark = measurements.sparkSession
    one = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).where(F.col("lo").isNotNull())
    days = one.select(
        "lo", "hi", F.explode(F.sequence("lo", "hi", F.make_dt_interval(days=F.lit(1)))).alias("day")
    )
    day_end = F.least(F.col("hi"), F.col("day") + F.make_dt_interval(days=F.lit(1)) - _step(spec))
    hours = days.select(F.explode(F.sequence("day", day_end, _step(spec))).alias(spec.time))
    return hours


def _spread_ids(roster: DataFrame, spec: FeedSpec) -> DataFrame:
    """The roster's ids over all shuffle partitions: few and small rows, of which each grows to many."""
    partitions = int(roster.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return roster.select(F.col(spec.entity).cast("int").alias(spec.entity)).repartition(partitions, spec.entity)


def expected_grid(
    measurements: DataFrame, roster: DataFrame, spec: FeedSpec, bounds: Bounds | None = None
) -> DataFrame:
    """Every (hour, roster entity) pair of the measured range.

    Each roster row expands its own hours, so no join of hours with entities is
    needed, and the roster is spread first, so no task makes the whole grid.
    """
    lo, hi = time_bounds(measurements, spec, bounds)
    return _spread_ids(roster, spec).select(
        F.explode(F.sequence(lo, hi, _step(spec))).alias(spec.time), spec.entity
    )


def _runs(measured: DataFrame, roster: DataFrame, lo: Column, hi: Column, spec: FeedSpec) -> DataFrame:
    """Missing intervals ``[start, end]`` per entity."""
    step = _step(spec)
    ts, ent = F.col(spec.time), F.col(spec.entity)
    order = Window.partitionBy(spec.entity).orderBy(spec.time)
    neighbours = measured.select(
        ent, ts, F.lag(ts).over(order).alias("prev"), F.lead(ts).over(order).alias("next")
    )
    leading = F.when(F.col("prev").isNull(), F.struct(lo.alias("start"), (ts - step).alias("end")))
    after = F.struct((ts + step).alias("start"), F.coalesce(F.col("next") - step, hi).alias("end"))
    runs = neighbours.select(ent, F.explode(F.array_compact(F.array(leading, after))).alias("run"))
    whole_range = F.struct(lo.alias("start"), hi.alias("end")).alias("run")
    silent = _silent(measured, roster, spec).where(lo.isNotNull()).select(spec.entity, whole_range)
    return runs.unionByName(silent).where(F.col("run.start") <= F.col("run.end"))


def _missing_hours(measured: DataFrame, lo: Column, hi: Column, spec: FeedSpec) -> DataFrame:
    """The missing (entity, hour) pairs of all entities with a reading in the range."""
    start, step = F.unix_micros(lo), spec.cadence_hours * 3_600_000_000
    since = F.unix_micros(spec.time) - start
    position = F.floor(since / step)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (position % 64).cast("int"))
    marked = measured.where(since % step == 0).groupBy(spec.entity, F.floor(position / 64).alias("block"))
    marked = marked.agg(F.bit_or(bit).alias("measured"))
    last = F.floor((F.unix_micros(hi) - start) / step)
    blocks = F.sequence(F.lit(0).cast("long"), F.floor(last / 64))
    expected = marked.select(spec.entity).distinct().select(spec.entity, F.explode(blocks).alias("block"))
    found = F.coalesce("measured", F.lit(0).cast("long"))
    hours = expected.join(marked, [spec.entity, "block"], "left").select(
        spec.entity, "block", found.alias("measured"), F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")
    )
    position = F.col("block") * 64 + F.col("bit")
    missing = hours.where((F.getbit("measured", "bit") == 0) & (position <= last))
    return missing.select(spec.entity, F.timestamp_micros(start + position * step).alias(spec.time))


def _silent(reported: DataFrame, roster: DataFrame, spec: FeedSpec) -> DataFrame:
    """Roster entities without any reading."""
    return _spread_ids(roster, spec).join(reported.select(spec.entity).distinct(), spec.entity, "left_anti")


def measurement_gaps(
    measurements: DataFrame, roster: DataFrame, spec: FeedSpec, bounds: Bounds | None = None
) -> DataFrame:
    """Every expected entity-hour with no clean measurement, recorded and never filled."""
    lo, hi = time_bounds(measurements, spec, bounds)
    measured = measurements.select(spec.time, spec.entity)
    if bounds is not None:
        measured = measured.where(F.col(spec.time).between(lo, hi))
    whole_range = F.explode(F.sequence(lo, hi, _step(spec))).alias(spec.time)
    silent = _silent(measured, roster, spec).where(lo.isNotNull()).select(spec.entity, whole_range)
    return _as_gaps(_missing_hours(measured, lo, hi, spec).unionByName(silent), spec)


def _as_gaps(hours: DataFrame, spec: FeedSpec) -> DataFrame:
    return hours.select(
        spec.time,
        utc_date(spec.time).alias("measurement_date"),
        F.col(spec.entity).cast("int").alias(spec.entity),
        F.lit(spec.gap_reason).alias("missing_reason"),
        F.lit(spec.as_of).cast("timestamp").alias("gap_detected_at"),
    )


def gaps_on_days(measurements: DataFrame, roster: DataFrame, days: Sequence[date], spec: FeedSpec, bounds: Bounds) -> DataFrame:
    """The gaps of single days, within the range of expected hours.

    ``measurements`` needs no rows of other days. Each entity's hours are made
    from its roster row, as many as the days have.
    """
    lo, hi = time_bounds(measurements, spec, bounds)
    start = lambda day: F.timestamp_seconds(F.unix_date(day) * 86400)
    day = _spread_ids(roster, spec).select(spec.entity, F.explode(F.lit(list(days)).cast("array<date>")).alias("measurement_date"))
    first, end = F.greatest(lo, start("measurement_date")), F.least(hi, start(F.date_add("measurement_date", 1)) - _step(spec))
    expected = day.where(first <= end).select("*", F.explode(F.sequence(first, end, _step(spec))).alias(spec.time))
    return _as_gaps(expected.join(measurements, [spec.entity, spec.time], "left_anti"), spec)


def outages(measurements: DataFrame, rejects: DataFrame, roster: DataFrame, spec: FeedSpec, power: str = "power_output") -> DataFrame:
    """Each unbroken run of missing hours, with what arrived meanwhile and the energy probably lost.

    A missing hour loses what the farm's turbines made on average in that hour.
    Rejected rows are counted per entity-hour first, so a gateway that keeps
    re-sending bad rows adds one row per hour to the join.
    """
    lo, hi = time_bounds(measurements, spec)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(spec.time) / 3600) * 3600).alias(spec.time)
    missing = _runs(measurements.select(spec.time, spec.entity), roster, lo, hi, spec).select(
        F.col(spec.entity).cast("int").alias(spec.entity), "run", F.explode(F.sequence("run.start", "run.end", _step(spec))).alias(spec.time)
    )
    bad = rejects.groupBy(spec.entity, hour).agg(F.count("*").alias("rejected_rows"))
    farm = measurements.groupBy(spec.time).agg(F.avg(power).alias("lost"))
    rows = missing.join(bad, [spec.entity, spec.time], "left").join(farm, spec.time, "left")
    return rows.groupBy(spec.entity, "run").agg(
        F.count("*").alias("missing_hours"),
        F.coalesce(F.sum("rejected_rows"), F.lit(0)).alias("rejected_rows"),
        F.coalesce(F.sum("lost"), F.lit(0.0)).alias("lost_energy_mwh"),
    ).select(
        spec.entity,
        F.col("run.start").alias("outage_start"),
        (F.col("run.end") + _step(spec)).alias("outage_end"),
        "missing_hours",
        (F.col("run.end") == hi).alias("is_ongoing"),
        "rejected_rows",
        "lost_energy_mwh",
    )
