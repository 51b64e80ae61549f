"""Conform raw rows to one text layout and parse them into typed columns.

Both steps are narrow projections: no shuffle, and Catalyst prunes every raw
column a downstream query does not use straight down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustlake.functions import text
from gustlake.spec import FeedSpec

LINEAGE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("_rescued_data", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("source_file_modified_at", T.TimestampType()),
    ]
)


def conform_raw_columns(raw: DataFrame, spec: FeedSpec, keep: dict[str, str] | None = None) -> DataFrame:
    """Rename the text fields to ``raw_*`` and keep the lineage columns.

    The rows are fitted to a declared schema, so a column the raw table lacks
    becomes NULL and every other column is dropped, except those named in
    ``keep`` (source name to output name), which pass through unchanged for
    reports that return the raw rows themselves. A NULL or absent
    ``ingestion_timestamp`` becomes the run's as-of time, so backfilled rows
    still order against regular loads.
    """
    keep = keep or {}
    readings = [T.StructField(f, T.StringType()) for f in spec.raw_fields]
    copies = [T.StructField(dst, raw.schema[src].dataType) for src, dst in keep.items()]
    layout = T.StructType([*readings, *LINEAGE.fields, *copies])
    conformed = raw.withColumns({dst: F.col(src) for src, dst in keep.items()}).to(layout)
    loaded = F.coalesce("ingestion_timestamp", F.lit(spec.as_of).cast("timestamp"))
    return conformed.withColumnsRenamed({f: f"raw_{f}" for f in spec.raw_fields}).withColumn("ingestion_timestamp", loaded)


def parse_typed_values(conformed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add typed time, UTC date, entity id, file groups and ``*_original`` measures.

    Parsing never raises: text of the wrong shape becomes NULL, and the
    validation rules turn those NULLs into reason codes.
    """
    raw_time = F.col(f"raw_{spec.time}")
    ts = text.strict_timestamp(raw_time)
    entity = text.integer_part(F.col(f"raw_{spec.entity}"))
    measures = [text.decimal_number(F.col(m.raw)).alias(m.original) for m in spec.measures]
    return conformed.select(
        "*",
        ts.alias(spec.time),
        text.utc_date(ts).alias("measurement_date"),
        entity.alias(spec.entity),
        text.file_group(F.col("source_file"), spec.file_pattern).alias("source_group_id"),
        text.expected_group(entity, spec.entities_per_file).alias("expected_source_group_id"),
        *measures,
    )


def parse_once(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The same rows, with these parsed columns worked out once, however often later steps name them.

    A filter on parsed columns would move below the parsing projection, and
    parse the text again for each mention. It can't pass an ``inline``.
    """
    kept = [c for c in parsed.columns if c not in columns]
    return parsed.select(*kept, F.inline(F.array(F.struct(*columns))))
