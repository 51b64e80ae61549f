"""The whole job: run identity, layer locations, appended files, and the expected grid's edges."""

import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from gustlake.operators import gaps
from gustlake.plans import pipeline, silver
from gustlake.session import checkpoint_root
from gustlake.sources import tables
from gustlake.spec import TURBINES

from .helpers import raw_rows, roster, utc
from .test_landing import HEADER, write


def test_appended_reading_reaches_gold_and_nothing_loads_twice(spark, tmp_path):
    root, ckpt = str(tmp_path / "wind farm"), str(tmp_path / "ckpt")
    layers = pipeline.Layers("bronze_p1", "silver_p1", "gold_p1")
    first = [HEADER, "2022-03-01 00:00:00,1,5,10,1.5"]

    def run():
        gold = pipeline.run_end_to_end(spark, root, roster(spark, 1), TURBINES, layers, ckpt, relative_to=root)
        return [(r["observed_count"], r["avg_power_output_mw"]) for r in gold.collect()], spark.table(layers.raw).count()

    write(root, "/data_group_1.csv", first, utc(2022, 3, 1, 1))
    assert run() == ([(1, 1.5)], 1)
    write(root, "/data_group_1.csv", [*first, "2022-03-01 01:00:00,1,5,10,2.5"], utc(2022, 3, 1, 2))
    assert run() == ([(2, 2.0)], 3)
    assert run() == ([(2, 2.0)], 3)

    raw = spark.table(layers.raw).select("pipeline_run_id", "ingestion_timestamp").distinct().collect()
    assert len({r[0] for r in raw}) == len({r[1] for r in raw}) == 2
    times = [
        spark.table(f"{table}").agg(F.min(column), F.max(column)).first()
        for table, column in (("gold_p1.turbine_power_summary_24h", "created_at"), ("gold_p1.turbine_power_anomalies_24h", "created_at"))
    ]
    assert len({t for pair in times for t in pair}) == 1

    scratch = checkpoint_root(spark).removeprefix("file:")
    stored = (tables.stored_table(spark, *name) for name in (("silver_p1", "wind_turbine_measurements"), ("gold_p1", "turbine_power_summary_24h")))
    for name in (layers.raw, *stored):
        location = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
        assert not location.removeprefix("file:").startswith(scratch)


def test_default_runs_differ_and_set_values_stay():
    one, other = TURBINES.started(), TURBINES.started()
    assert one.run_id != other.run_id and one.started() == one
    fixed = TURBINES.with_options(run_id="r", as_of=utc(2026, 3, 1))
    assert fixed.started() == fixed


@pytest.fixture
def new_york():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_no_hour_is_lost_when_the_local_clock_changes(spark, new_york):
    # New York's clocks went back on 2022-11-06 at 06:00 UTC.
    hours = ["2022-11-06 05:00:00", "2022-11-06 07:00:00"]
    measured = spark.createDataFrame([(h, 1) for h in hours], "timestamp string, turbine_id int").withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    spine = gaps.hour_spine(measured, TURBINES).select(F.col("timestamp").cast("string")).collect()
    assert sorted(r[0][11:13] for r in spine) == ["05", "06", "07"]
    found = gaps.measurement_gaps(measured, roster(spark, 2), TURBINES)
    got = sorted((r[0], r[1][11:13]) for r in found.select("turbine_id", F.col("timestamp").cast("string")).collect())
    assert got == [(1, "06"), (2, "05"), (2, "06"), (2, "07")]


def test_one_file_roster_is_expanded_in_several_tasks(spark):
    measured = spark.createDataFrame([("2022-03-01 00:00:00", 1), ("2022-03-01 02:00:00", 1)], "timestamp string, turbine_id int")
    grid = gaps.expected_grid(measured.withColumn("timestamp", F.col("timestamp").cast("timestamp")), roster(spark, 50).coalesce(1), TURBINES)
    assert grid.count() == 150
    assert grid.select(F.spark_partition_id()).distinct().count() > 1


def test_measurements_and_rejects_are_written_at_the_same_time(spark, monkeypatch):
    both, write = threading.Barrier(2, timeout=60), tables.Release.write

    def once_both_began(release, df, namespace, table, **options):
        if table != silver.GAP_TABLE:
            both.wait()
        return write(release, df, namespace, table, **options)

    monkeypatch.setattr(tables.Release, "write", once_both_began)
    raw = raw_rows(spark, [("2022-03-01 00:00:00", "1", "5", "10", "1.5"), ("2022-03-01 01:00:00", "9", "5", "10", "1.5")])
    found = pipeline.write_silver(spark, raw, roster(spark, 1), TURBINES, pipeline.Layers("bronze_p9", "silver_p9", "gold_p9"))
    assert (found.measurements.count(), found.rejects.count(), found.gaps.count()) == (1, 1, 0)
