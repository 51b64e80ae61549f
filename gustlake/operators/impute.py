"""Fill missing measures of each kept reading from its entity-day.

Fill values come from the deduplicated winners only, grouped by entity and
UTC date. Winners are unique per entity-hour, so a group holds at most one
day of readings (24 at an hourly cadence) whatever the raw volume: the window
below can never grow with duplicates or with a hot entity.

* Median measures use the lower middle reading, ``percentile_disc(0.5)``: the
  ceil(n/2)-th smallest of n values, always an actual reading.
* Angles use the circular mean, ``atan2(mean sin, mean cos)`` in [0, 360).

All fill values are window aggregates over one partition spec, so Spark plans
a single exchange and sort for the whole step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F

from gustlake.operators.rules import ERRORS, code_list
from gustlake.spec import CIRCULAR_MEAN, MEDIAN, FeedSpec, MeasureSpec


def lower_median(c: str, over: WindowSpec | None = None) -> Column:
    """The ceil(n/2)-th smallest non-NULL value, as an aggregate or over a window."""
    if over is None:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)")
    # Sorted only where a value is asked for, which few rows do.
    values = F.collect_list(c).over(over)
    return F.get(F.sort_array(values), F.floor((F.size(values) - 1) / 2).cast("int"))


def circular_mean_degrees(c: str, over: WindowSpec | None = None) -> Column:
    """The mean direction of angles in degrees, in [0, 360), NULL without angles."""
    theta = F.radians(F.col(c))
    sin, cos = F.avg(F.sin(theta)), F.avg(F.cos(theta))
    if over is not None:
        sin, cos = sin.over(over), cos.over(over)
    return F.pmod(F.degrees(F.atan2(sin, cos)), F.lit(360.0))


def fill_value(m: MeasureSpec, source: str, over: WindowSpec | None = None) -> Column:
    if m.fill == MEDIAN:
        return lower_median(source, over)
    if m.fill == CIRCULAR_MEAN:
        return circular_mean_degrees(source, over)
    raise ValueError(f"unknown fill method {m.fill!r}")


def fill_column(m: MeasureSpec) -> str:
    return "mean_" + m.name if m.fill == CIRCULAR_MEAN else "median_" + m.name


def day_fill_values(winners: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per (entity, date) with each measure's fill value, NULL without donors."""
    return winners.groupBy(spec.entity, "measurement_date").agg(
        *(fill_value(m, m.original).alias(fill_column(m)) for m in spec.measures)
    )


def impute_and_flag(readings: DataFrame, spec: FeedSpec, *apart: str, donors: Column | None = None) -> DataFrame:
    """Fill each NULL measure from its entity-day and flag what was filled.

    A flag is true only when the parsed value was NULL and a fill value
    exists; one donor is enough. Filled values are not range-checked. Rows
    that differ in the columns ``apart`` never fill each other, and only rows
    for which ``donors`` holds fill others; by default all do.
    """
    day = Window.partitionBy(spec.entity, "measurement_date", *apart)
    given = {m.name: f"_given_{m.name}" for m in spec.measures}
    offered = {given[m.name]: F.col(m.original) if donors is None else F.when(donors, F.col(m.original)) for m in spec.measures}
    fills = [F.when(F.col(m.original).isNull(), fill_value(m, given[m.name], day)).alias(fill_column(m)) for m in spec.measures]
    out = readings.withColumns(offered).select("*", *fills)
    cols = [F.col(c) for c in readings.columns]
    filled = []
    for m in spec.measures:
        fill = F.col(fill_column(m))
        filled.append(F.coalesce(m.original, fill).alias(m.name))
        filled.append(fill.isNotNull().alias(m.imputed_flag))
    return out.select(*cols, *filled)


def missing_codes(spec: FeedSpec) -> Column:
    """Codes for measures that stay NULL after imputation, in measure order."""
    return code_list([(m.missing_code, F.col(m.name).isNull()) for m in spec.measures])


def split_unimputable(imputed: DataFrame, spec: FeedSpec) -> tuple[DataFrame, DataFrame]:
    """Complete readings and readings still missing a measure (with their codes)."""
    checked = imputed.withColumn(ERRORS, missing_codes(spec))
    complete = F.size(ERRORS) == 0
    return checked.filter(complete).drop(ERRORS), checked.filter(~complete)
