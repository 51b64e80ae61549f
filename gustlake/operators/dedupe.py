"""Resolve repeated readings of one entity-hour to the latest arrival.

Copies of a reading are numbered from the latest to the earliest: by ingestion
time, file modification time, file path, then the raw texts. NULL loses every
comparison. Copy 1 is kept, and all others are superseded, so one pass over
the readings finds both.

Readings are dealt out by entity and date. That spreads a gateway that re-sends
its readings constantly over as many tasks as it has days, and whatever looks
at an entity's whole day afterwards needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustlake.spec import FeedSpec

COPY = "_copy"
APART = "_apart"


def ordering_fields(spec: FeedSpec) -> list[str]:
    """Tie-break order for copies of one reading, most significant first."""
    return [
        "ingestion_timestamp",
        "source_file_modified_at",
        "source_file",
        *(f"raw_{f}" for f in spec.raw_fields),
    ]


def rank_copies(readings: DataFrame, spec: FeedSpec, apart: Column | None = None) -> DataFrame:
    """Number each reading's copies from the latest, and count them in ``duplicate_count``.

    Rows in which ``apart`` isn't NULL only compete with those that have the same value there.
    """
    day = [spec.entity, "measurement_date", APART]
    latest_first = [F.desc_nulls_last(c) for c in ordering_fields(spec)]
    hour = Window.partitionBy(*day, spec.time).orderBy(*latest_first)
    everything = hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dealt = readings.withColumn(APART, F.lit(None).cast("long") if apart is None else apart).repartition(*day)
    return dealt.select(
        "*", F.row_number().over(hour).alias(COPY), F.count(F.lit(1)).over(everything).alias("duplicate_count")
    )
