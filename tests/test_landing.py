"""Landing files: header mapping, rescue, checkpointed ingest, changed files, sinks."""

import json
import os

import pytest
from pyspark.sql import functions as F

from gustlake.sources import tables
from gustlake.spec import TURBINES

from .helpers import utc

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"


def write(root, rel, lines, mtime=None, crlf=False):
    path = os.path.join(root, rel.lstrip("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(path, "w", newline="") as fh:
        fh.write(end.join(lines) + end)
    if mtime is not None:
        os.utime(path, (mtime.timestamp(), mtime.timestamp()))
    return path


def test_overwrite_replaces_data_and_schema(spark, tmp_path):
    tables.ensure_namespaces(spark, "silver_t4", location_root=str(tmp_path / "wh"))
    tables.ensure_namespaces(spark, "silver_t4", location_root=str(tmp_path / "wh"))
    first = spark.range(1, 21).withColumnRenamed("id", "turbine_id")
    tables.overwrite_table(first, "silver_t4", "roster_check")
    second = first.where("turbine_id <= 10").withColumn("group_id", F.floor((F.col("turbine_id") - 1) / 5) + 1)
    tables.overwrite_table(second, "silver_t4", "roster_check")
    back = tables.read_table(spark, "silver_t4", "roster_check")
    assert back.columns == ["turbine_id", "group_id"] and back.count() == 10


def test_quoted_names_are_accepted(spark, tmp_path):
    tables.ensure_namespaces(spark, "order", location_root=str(tmp_path / "wh"))
    tables.overwrite_table(spark.range(3), "order", "group")
    assert tables.read_table(spark, "order", "group").count() == 3


def test_external_table_files_are_never_overwritten(spark, tmp_path):
    data = str(tmp_path / "ext")
    spark.range(5).write.parquet(data)
    tables.ensure_namespaces(spark, "bronze_t5", location_root=str(tmp_path / "wh"))
    tables.register_files_as_table(spark, data, "bronze_t5", "raw")
    tables.save_table(spark.range(2), "bronze_t5", "raw")
    assert spark.read.parquet(data).count() == 5
    assert tables.read_table(spark, "bronze_t5", "raw").count() == 2
