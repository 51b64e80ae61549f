"""Validation, deduplication, imputation and gaps on small hand-made readings."""

from pyspark.sql import functions as F

from gustlake.plans.silver import SilverBuild

from .helpers import TURBINES, naive, raw_rows, roster, utc

T0 = "2022-03-01 00:00:00"
T1 = "2022-03-01 01:00:00"
T2 = "2022-03-01 02:00:00"


def build(spark, rows, fleet=2, stage=None):
    return SilverBuild(raw_rows(spark, rows), roster(spark, fleet), TURBINES, stage)


def codes_of(build_, **where):
    df = build_.validated
    for k, v in where.items():
        df = df.where(F.col(k) == v)
    return [r["validation_errors"] for r in df.collect()]


def test_two_turbine_scenario(spark):
    rows = [
        (T0, "1", "10.0", "100", "2.0", "/landing/data_group_1.csv", utc(2022, 3, 1, 1)),
        (T0, "1", "11.0", "110", "2.2", "/landing/data_group_1.csv", utc(2022, 3, 1, 2)),
        (T1, "1", "", "", "", "/landing/data_group_1.csv", utc(2022, 3, 1, 2)),
        (T0, "2", "12.0", "120", "3.0", "/landing/data_group_1.csv", utc(2022, 3, 1, 2)),
        (T0, "6", "12.0", "120", "3.0", "/landing/data_group_1.csv", utc(2022, 3, 1, 2)),
        (T2, "2", "12.0", "120", "99.0", "/landing/data_group_1.csv", utc(2022, 3, 1, 2)),
    ]
    b = build(spark, rows)
    m = {(naive(r["timestamp"]).hour, r["turbine_id"]): r for r in b.measurements.collect()}
    assert set(m) == {(0, 1), (1, 1), (0, 2)}
    assert m[(0, 1)]["power_output"] == 2.2 and m[(0, 1)]["duplicate_count"] == 2
    filled = m[(1, 1)]
    assert filled["power_output"] == 2.2 and filled["power_output_was_imputed"]
    assert filled["wind_speed"] == 11.0 and abs(filled["wind_direction"] - 110) < 1e-6
    rejects = sorted(",".join(r["validation_errors"]) for r in b.rejects.collect())
    assert rejects == [
        "duplicate_turbine_hour",
        "invalid_turbine_id,turbine_file_mismatch",
        "power_output_out_of_range",
    ]
    gaps = [(naive(r["timestamp"]).hour, r["turbine_id"]) for r in b.gaps.collect()]
    assert gaps == [(1, 2)]
    assert b.raw.count() == b.measurements.count() + b.rejects.count()


def test_out_of_roster_id_alone(spark):
    b = build(spark, [(T0, "3", "1", "1", "1")])
    assert codes_of(b) == [["invalid_turbine_id"]]


def test_off_hour_reading_is_never_rounded(spark):
    b = build(spark, [("2022-03-01 00:15:00", "1", "1", "1", "1")])
    assert codes_of(b) == [["timestamp_not_on_hour"]]
    assert b.measurements.count() == 0


def test_every_rule_fires_in_order(spark):
    # Made-up garbage row for the test: every field is wrong at once.
    row = ("bad", "T1", "calm", "NNE", "n/a", "/landing/unknown.csv", utc(2022, 3, 1), '{"_c5":"x"}')
    b = build(spark, [row])
    assert codes_of(b) == [
        [
            "invalid_timestamp",
            "invalid_turbine_id",
            "invalid_source_file",
            "invalid_wind_speed",
            "invalid_wind_direction",
            "invalid_power_output",
            "rescued_data_present",
        ]
    ]


def test_range_edges_and_nan(spark):
    rows = [
        (T0, "1", "0", "0", "0"),
        (T1, "1", "60", "359", "10"),
        (T2, "1", "NaN", "359.5", "Infinity"),
        ("2022-03-01 03:00:00", "1", "75.0", "360", "-1"),
        ("2022-03-01 04:00:00", "1", "\t", " ", "12.5"),
    ]
    b = build(spark, rows)
    got = {naive(r["timestamp"]).hour: r["validation_errors"] for r in b.validated.collect()}
    assert got[0] == [] and got[1] == []
    assert got[2] == ["wind_speed_out_of_range", "wind_direction_out_of_range", "power_output_out_of_range"]
    assert got[3] == ["wind_speed_out_of_range", "wind_direction_out_of_range", "power_output_out_of_range"]
    assert got[4] == ["invalid_wind_speed", "power_output_out_of_range"]


def test_newer_invalid_copy_does_not_displace_valid_one(spark):
    rows = [
        (T0, "1", "5", "10", "1.0", "/landing/data_group_1.csv", utc(2022, 3, 1, 1)),
        (T0, "1", "5", "10", "99", "/landing/data_group_1.csv", utc(2022, 3, 1, 5)),
    ]
    b = build(spark, rows)
    m = b.measurements.collect()
    assert len(m) == 1 and m[0]["power_output"] == 1.0 and m[0]["duplicate_count"] == 1


def test_newer_blank_copy_wins_and_is_imputed(spark):
    rows = [
        (T0, "1", "5", "10", "1.0", "/landing/data_group_1.csv", utc(2022, 3, 1, 1)),
        (T0, "1", "", "", "", "/landing/data_group_1.csv", utc(2022, 3, 1, 5)),
        (T1, "1", "6", "20", "3.0", "/landing/data_group_1.csv", utc(2022, 3, 1, 1)),
    ]
    b = build(spark, rows)
    m = {naive(r["timestamp"]).hour: r for r in b.measurements.collect()}
    assert m[0]["power_output"] == 3.0 and m[0]["power_output_was_imputed"]
    assert m[0]["duplicate_count"] == 2


def test_null_ingestion_time_counts_as_as_of_and_wins(spark):
    rows = [
        (T0, "1", "5", "10", "1.0", "/landing/data_group_1.csv", utc(2022, 3, 1, 1)),
        (T0, "1", "5", "10", "2.0", "/landing/data_group_1.csv", None, None, utc(2022, 3, 1)),
    ]
    m = build(spark, rows).measurements.collect()
    assert m[0]["power_output"] == 2.0
    assert naive(m[0]["ingestion_timestamp"]) == naive(TURBINES.as_of)


def test_tied_copies_resolve_the_same_under_any_partitioning(spark):
    same = (T0, "1", "5", "10", "1.0", "/landing/data_group_1.csv", utc(2022, 3, 1, 1))
    other = (T0, "1", "5", "10", "2.0", "/landing/data_group_1.csv", utc(2022, 3, 1, 1))
    rows = [same, other, same, other, same]
    winners = set()
    for parts in (1, 3, 7):
        raw = raw_rows(spark, rows).repartition(parts)
        b = SilverBuild(raw, roster(spark, 2), TURBINES)
        m = b.measurements.collect()
        winners.add(m[0]["power_output"])
        assert m[0]["duplicate_count"] == 5
        sup = b.superseded.collect()
        assert len(sup) == 4
    # Ties break on the raw texts, greatest first: '2.0' > '1.0'.
    assert winners == {2.0}


def test_identical_repeats_keep_all_but_one_as_superseded(spark):
    row = (T0, "1", "5", "10", "1.0")
    b = build(spark, [row] * 4)
    assert b.measurements.first()["duplicate_count"] == 4
    sup = b.superseded.collect()
    assert len(sup) == 3 and all(r["validation_errors"] == ["duplicate_turbine_hour"] for r in sup)


def test_lower_median_is_an_actual_reading(spark):
    rows = [(f"2022-03-01 0{h}:00:00", "1", str(v), "10", str(v)) for h, v in enumerate([1, 2, 3, 4])]
    rows.append(("2022-03-01 05:00:00", "1", "", "10", ""))
    b = build(spark, rows)
    filled = b.measurements.where(F.col("power_output_was_imputed")).first()
    assert filled["power_output"] == 2.0 and filled["wind_speed"] == 2.0


def test_circular_mean_near_north(spark):
    rows = [
        (T0, "1", "5", "359", "1"),
        (T1, "1", "5", "1", "1"),
        (T2, "1", "5", "", "1"),
    ]
    filled = build(spark, rows).measurements.where(F.col("wind_direction_was_imputed")).first()
    angle = filled["wind_direction"] % 360
    assert min(angle, 360 - angle) < 0.01


def test_direction_donors_359_and_0_fill_359_5_without_range_check(spark):
    rows = [(T0, "1", "5", "359", "1"), (T1, "1", "5", "0", "1"), (T2, "1", "5", "", "1")]
    filled = build(spark, rows).measurements.where(F.col("wind_direction_was_imputed")).first()
    assert abs(filled["wind_direction"] - 359.5) < 1e-6


def test_day_without_donor_rejects_every_winner(spark):
    rows = [(T0, "1", "5", "10", ""), (T1, "1", "5", "10", " "), (T0, "2", "5", "10", "1")]
    b = build(spark, rows)
    un = b.unimputable.collect()
    assert sorted(naive(r["timestamp"]).hour for r in un) == [0, 1]
    assert all(r["validation_errors"] == ["missing_power_output"] for r in un)
    ledger = b.rejects.where(F.array_contains("validation_errors", "missing_power_output")).collect()
    assert len(ledger) == 2 and all(r["wind_speed"] == 5.0 for r in ledger)


def test_all_rows_rejected_gives_no_measurements_and_no_gaps(spark):
    b = build(spark, [("bad", "1", "1", "1", "1"), (T0, "9", "1", "1", "1")])
    assert b.measurements.count() == 0 and b.gaps.count() == 0 and b.rejects.count() == 2


def test_empty_input(spark):
    b = SilverBuild(raw_rows(spark, []), roster(spark, 3), TURBINES)
    assert b.measurements.count() == 0 and b.rejects.count() == 0 and b.gaps.count() == 0


def test_gaps_and_measurements_partition_the_grid(spark):
    rows = [(f"2022-03-01 {h:02d}:00:00", str(t), "5", "10", "1") for t in (1, 2) for h in range(0, 10, t)]
    b = build(spark, rows, fleet=4)
    grid = {(h, t) for t in (1, 2, 3, 4) for h in range(0, 10)}
    measured = {(naive(r["timestamp"]).hour, r["turbine_id"]) for r in b.measurements.collect()}
    gaps = [(naive(r["timestamp"]).hour, r["turbine_id"]) for r in b.gaps.collect()]
    assert len(gaps) == len(set(gaps))
    assert measured | set(gaps) == grid and not (measured & set(gaps))


def test_staged_build_matches_lazy_build(spark, tmp_path):
    rows = [(T0, "1", "5", "10", "1"), (T0, "1", "6", "10", "1"), (T1, "2", "5", "10", "")]
    lazy = build(spark, rows)
    staged = build(spark, rows, stage=str(tmp_path / "stage"))
    out = staged.staged_outputs()
    assert sorted(lazy.measurements.collect()) == sorted(out.measurements.collect())
    assert sorted(map(str, lazy.rejects.collect())) == sorted(map(str, out.rejects.collect()))
    assert sorted(lazy.gaps.collect()) == sorted(out.gaps.collect())


def test_filters_on_parsed_columns_do_not_parse_again(spark):
    raw = raw_rows(spark, [("2022-03-01 00:00:00", "1", "5", "10", "1.5")])
    plan = SilverBuild(raw, roster(spark, 2), TURBINES).winners._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("regexp_extract" in line for line in filters)


def test_measurements_and_rejects_need_one_shuffle_each(spark):
    b = build(spark, [(T0, "1", "5", "10", "1.5")])
    for output in (b.measurements, b.rejects):
        assert output._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1


def test_copies_of_a_reading_never_fill_it(spark):
    late = utc(2022, 3, 1, 9)
    rows = [(T0, "1", "5", "10", "3"), (T0, "1", "5", "10", "", "/landing/data_group_1.csv", late), (T1, "1", "5", "10", "1")]
    filled = {naive(r["timestamp"]).hour: r["power_output"] for r in build(spark, rows).measurements.collect()}
    assert filled == {0: 1.0, 1: 1.0}


def test_days_are_sorted_once(spark):
    plan = build(spark, [(T0, "1", "5", "10", "1.5")]).resolved._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_only_the_columns_asked_for_are_staged(spark, tmp_path):
    rows = [(T0, "1", "5", "10", "1"), (T0, "1", "6", "10", "2"), (T1, "2", "5", "10", ""), (T2, "1", "", "20", "3")]
    whole = build(spark, rows)
    stage, columns = str(tmp_path / "stage"), ["timestamp", "turbine_id", "power_output"]
    few = SilverBuild(raw_rows(spark, rows), roster(spark, 2), TURBINES, stage, columns=columns)
    for output in ("measurements", "rejects"):
        ours, all_columns = getattr(few, output), getattr(whole, output)
        assert sorted(map(str, ours.collect())) == sorted(map(str, all_columns.select(ours.columns).collect()))
    assert spark.read.parquet(f"{stage}/resolved").columns == ["timestamp", "turbine_id", "validation_errors", "power_output"]
