"""Reports on small cases worked out by hand."""

from pyspark.sql import functions as F

from gustlake.operators import reports

from .helpers import TURBINES, roster


def test_sensor_drift_compares_with_the_others_of_a_file(spark):
    rows = [
        # Hour 0: turbine 1 reads 3 above the mean of 2 and 3, and turbine 6 is alone in its file.
        ("2026-02-05 00:00:00", 1, 1, 8.0, False), ("2026-02-05 00:00:00", 2, 1, 4.0, False),
        ("2026-02-05 00:00:00", 3, 1, 6.0, False), ("2026-02-05 00:00:00", 6, 2, 9.0, False),
        # Hour 1: turbine 3's value is filled in, so 1 and 2 have only each other.
        ("2026-02-05 01:00:00", 1, 1, 5.0, False), ("2026-02-05 01:00:00", 2, 1, 4.0, False), ("2026-02-05 01:00:00", 3, 1, 99.0, True),
    ]
    columns = "timestamp string, turbine_id int, source_group_id int, wind_speed double, wind_speed_was_imputed boolean"
    measured = spark.createDataFrame(rows, columns).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    got = {r["turbine_id"]: (r["compared_hours"], r["drift_mps"]) for r in reports.sensor_drift(measured, TURBINES).collect()}
    assert got == {1: (2, 2.0), 2: (2, -2.0), 3: (1, 0.0)}


def test_energy_losses_rank_outages_and_poor_days(spark):
    made = spark.createDataFrame([(1, 6.0), (1, 2.0), (2, 5.0)], "turbine_id int, power_output double")
    out = spark.createDataFrame([(1, 1.0), (1, 0.5), (3, 2.0001)], "turbine_id int, lost_energy_mwh double")
    # Turbine 1 has a day 0.5 below its curve and one far above it.
    days = spark.createDataFrame([(1, 3.0, 2.5), (1, 1.0, 9.0), (2, 4.0, 4.0)], "turbine_id int, expected_mwh double, actual_mwh double")
    got = {r["turbine_id"]: tuple(r)[1:] for r in reports.energy_losses(made, out, days, roster(spark, 4), TURBINES).collect()}
    assert got == {
        1: (8.0, 1.5, 0.5, 2.0, 0.2, 1), 2: (5.0, 0.0, 0.0, 0.0, 0.0, 3),
        3: (0.0, 2.0001, 0.0, 2.0001, 1.0, 1), 4: (0.0, 0.0, 0.0, 0.0, None, 3),
    }
