"""Window summaries and peer-based anomaly scoring on small hand-made tables."""

import math
from pyspark.sql import types as T

from gustlake.operators import summary
from gustlake.plans import gold

from .helpers import TURBINES, naive, utc

MEAS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("turbine_id", T.LongType()),
        T.StructField("power_output", T.DoubleType()),
    ]
)
KEYS = T.StructType([T.StructField("timestamp", T.TimestampType()), T.StructField("turbine_id", T.LongType())])


def _summary_inputs(spark):
    m = spark.createDataFrame(
        [(utc(2022, 3, 1, 0), 1, 2.0), (utc(2022, 3, 1, 1), 1, 4.0), (utc(2022, 3, 1, 0), 2, 3.0)], MEAS
    )
    r = spark.createDataFrame([(utc(2022, 3, 1, 2), 1)], KEYS)
    g = spark.createDataFrame([(utc(2022, 3, 1, 1), 2)], KEYS)
    return m, r, g


def test_summary_counts_and_statistics(spark):
    m, r, g = _summary_inputs(spark)
    rows = {x["turbine_id"]: x for x in gold.build_summary(m, r, g, TURBINES).collect()}
    one, two = rows[1], rows[2]
    assert (one["observed_count"], one["rejected_count"], one["expected_count"]) == (2, 1, 24)
    assert one["completeness_pct"] == 8.33 and one["avg_power_output_mw"] == 3.0
    assert math.isclose(one["stddev_power_output_mw"], math.sqrt(2))
    assert (two["observed_count"], two["gap_count"], two["completeness_pct"]) == (1, 1, 4.17)
    assert two["stddev_power_output_mw"] is None
    summ = gold.build_summary(m, r, g, TURBINES)
    assert len(summ.columns) == len(set(summ.columns)) == 14


def test_superseded_rejects_count_separately(spark):
    rej = spark.createDataFrame(
        [(utc(2022, 3, 1), 1, ["duplicate_turbine_hour"]), (utc(2022, 3, 1), 1, ["invalid_wind_speed"]),
         (None, 1, ["invalid_timestamp"]), (utc(2022, 3, 1), None, ["invalid_turbine_id"]),
         (utc(2022, 3, 1), 99, ["invalid_turbine_id"])],
        "timestamp timestamp, turbine_id int, validation_errors array<string>",
    )
    rows = {x["turbine_id"]: x for x in summary.window_reject_counts(rej, TURBINES).collect()}
    assert (rows[1]["rejected_count"], rows[1]["superseded_count"]) == (1, 1)
    assert (rows[99]["rejected_count"], rows[99]["superseded_count"]) == (1, 0)
    assert set(rows) == {1, 99}


def test_five_hour_windows_align_to_the_epoch(spark):
    m = spark.createDataFrame([(utc(2022, 3, 1, 0), 1, 1.0)], MEAS)
    row = summary.window_power_stats(m, TURBINES, hours=5).first()
    assert naive(row["window_start"]) == naive(utc(2022, 2, 28, 21))
    assert naive(row["window_end"]) == naive(utc(2022, 3, 1, 2))


def _means(spark, values):
    return spark.createDataFrame(
        [(utc(2022, 3, 1), utc(2022, 3, 2), i + 1, v) for i, v in enumerate(values)],
        "window_start timestamp, window_end timestamp, turbine_id int, avg_power_output_mw double",
    )


def test_silent_turbine_keeps_summary_row(spark):
    hours = [utc(2022, 3, 1, h) for h in range(24)]
    m = spark.createDataFrame([(hours[0], 1, 2.0)], MEAS)
    g = spark.createDataFrame([(h, 1) for h in hours[1:]] + [(h, 2) for h in hours], KEYS)
    r = spark.createDataFrame([], "timestamp timestamp, turbine_id int, validation_errors array<string>")
    out = gold.build_gold(m, r, g, TURBINES)
    s = {x["turbine_id"]: x for x in out.summary.collect()}
    assert (s[2]["observed_count"], s[2]["gap_count"], s[2]["completeness_pct"]) == (0, 24, 0.0)
    assert s[2]["avg_power_output_mw"] is None
    a = {x["turbine_id"]: x for x in out.anomalies.collect()}
    assert a[2]["evaluation_status"] == "missing_measurements" and a[2]["is_anomaly"] is False
    assert a[1]["evaluation_status"] == "insufficient_variance"
    assert out.anomalies.count() == out.summary.count()
