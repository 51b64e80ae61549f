from datetime import datetime, timezone

from pyspark.sql import types as T

from gustlake import spec

# A fixed run, so that results can be compared.
TURBINES = spec.TURBINES.with_options(run_id="run-0001", as_of=datetime(2026, 3, 1, tzinfo=timezone.utc))

RAW_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("turbine_id", T.StringType()),
        T.StructField("wind_speed", T.StringType()),
        T.StructField("wind_direction", T.StringType()),
        T.StructField("power_output", T.StringType()),
        T.StructField("_rescued_data", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_file_modified_at", T.TimestampType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("pipeline_run_id", T.StringType()),
    ]
)


def utc(y, mo, d, h=0, mi=0, s=0):
    return datetime(y, mo, d, h, mi, s, tzinfo=timezone.utc)


def raw_rows(spark, rows):
    """Raw rows from tuples (time, id, speed, direction, power[, file[, ingested[, rescued[, modified]]]])."""
    full = []
    for r in rows:
        ts, tid, ws, wd, po = r[:5]
        source = r[5] if len(r) > 5 else "/landing/data_group_1.csv"
        ingested = r[6] if len(r) > 6 else utc(2022, 3, 1, 2)
        rescued = r[7] if len(r) > 7 else None
        modified = r[8] if len(r) > 8 else ingested
        full.append((ts, tid, ws, wd, po, rescued, source, modified, ingested, "bronze-run"))
    return spark.createDataFrame(full, RAW_SCHEMA)


def roster(spark, n):
    return spark.range(1, n + 1).withColumnRenamed("id", "turbine_id")


def naive(dt):
    """Compare collected timestamps (naive UTC in a UTC session) with aware ones."""
    return dt.replace(tzinfo=None) if dt is not None and dt.tzinfo else dt
