"""Fill values agree with brute-force definitions on generated groups."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window

from gustlake.operators import gaps, impute

from .helpers import TURBINES, naive, utc

groups = st.lists(
    st.lists(st.one_of(st.none(), st.integers(0, 359).map(float)), min_size=1, max_size=24), min_size=1, max_size=6
)


def _rows(data):
    return [(g, v) for g, values in enumerate(data) for v in values]


@settings(max_examples=15, deadline=None)
@given(groups)
def test_lower_median_is_the_ceil_half_smallest_reading(spark, data):
    df = spark.createDataFrame(_rows(data), "g int, v double")
    window = Window.partitionBy("g")
    got = {
        r["g"]: r["m"]
        for r in df.select("g", impute.lower_median("v", window).alias("m")).distinct().collect()
    }
    for g, values in enumerate(data):
        present = sorted(v for v in values if v is not None)
        expected = present[math.ceil(len(present) / 2) - 1] if present else None
        assert got[g] == expected


@settings(max_examples=15, deadline=None)
@given(groups)
def test_circular_mean_matches_vector_mean(spark, data):
    df = spark.createDataFrame(_rows(data), "g int, v double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(impute.circular_mean_degrees("v").alias("m")).collect()}
    for g, values in enumerate(data):
        present = [v for v in values if v is not None]
        if not present:
            assert got[g] is None
            continue
        s = sum(math.sin(math.radians(v)) for v in present) / len(present)
        c = sum(math.cos(math.radians(v)) for v in present) / len(present)
        if abs(s) < 1e-9 and abs(c) < 1e-9:
            continue
        expected = math.degrees(math.atan2(s, c)) % 360
        diff = abs(got[g] - expected) % 360
        assert 0 <= got[g] < 360 and min(diff, 360 - diff) < 1e-6


def test_explicit_bounds_limit_the_grid(spark):
    m = spark.createDataFrame(
        [(utc(2022, 3, 1, 0), 1), (utc(2022, 3, 1, 3), 1), (utc(1999, 1, 1, 0), 1)],
        "timestamp timestamp, turbine_id int",
    )
    roster = spark.range(1, 3).withColumnRenamed("id", "turbine_id")
    bounds = (utc(2022, 3, 1, 0), utc(2022, 3, 1, 3))
    got = sorted((naive(r["timestamp"]).hour, r["turbine_id"]) for r in gaps.measurement_gaps(m, roster, TURBINES, bounds).collect())
    assert got == sorted([(1, 1), (2, 1), (0, 2), (1, 2), (2, 2), (3, 2)])
    assert gaps.hour_spine(m, TURBINES, bounds).count() == 4


def test_gaps_of_several_days_are_found_whole(spark):
    hours = [0, 63, 64, 130]
    m = spark.createDataFrame([(utc(2022, 3, 1 + h // 24, h % 24), 1) for h in hours], "timestamp timestamp, turbine_id int")
    roster = spark.range(1, 2).withColumnRenamed("id", "turbine_id")
    found = [naive(r["timestamp"]) for r in gaps.measurement_gaps(m, roster, TURBINES).collect()]
    assert sorted((t.day - 1) * 24 + t.hour for t in found) == [h for h in range(131) if h not in hours]


def _present_then_value(value):
    # With reverse=True: non-NULL before NULL, then greatest first.
    return (value is not None, "" if value is None else value)


copies = st.lists(
    st.tuples(
        st.sampled_from(["2022-03-01 00:00:00", "2022-03-01 01:00:00"]),
        st.sampled_from(["1", "2", " 1 "]),
        st.sampled_from(["5", "6", "", None]),
        st.one_of(st.none(), st.integers(0, 2)),
        st.one_of(st.none(), st.integers(0, 2)),
        st.sampled_from(["/l/data_group_1.csv", "/l/old_data_group_1.csv"]),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=8, deadline=None)
@given(copies)
def test_latest_copy_and_superseded_match_a_sort(spark, rows):
    from gustlake.plans.silver import SilverBuild

    from .helpers import raw_rows

    def stamp(hour):
        return None if hour is None else utc(2022, 3, 1, 3 + hour)

    raw = raw_rows(
        spark,
        [(ts, ident, ws, "10", "1", path, stamp(ing), None, stamp(mod)) for ts, ident, ws, ing, mod, path in rows],
    )
    build = SilverBuild(raw, spark.range(1, 3).withColumnRenamed("id", "turbine_id"), TURBINES)
    winners = {
        (naive(r["timestamp"]).hour, r["turbine_id"]): (r["raw_turbine_id"], r["raw_wind_speed"], r["source_file"], r["duplicate_count"])
        for r in build.winners.collect()
    }
    groups = {}
    for ts, ident, ws, ing, mod, path in rows:
        key = (int(ts[11:13]), int(ident.strip()))
        ingested = stamp(ing) or TURBINES.as_of
        order = [ingested.timestamp(), stamp(mod).timestamp() if mod is not None else None, path, ts, ident, ws, "10", "1"]
        groups.setdefault(key, []).append((order, (ident, ws, path)))
    expected = {}
    for key, items in groups.items():
        ranked = sorted(items, key=lambda item: [_present_then_value(v) for v in item[0]], reverse=True)
        top = ranked[0][1]
        expected[key] = (*top, len(items))
    assert winners == expected
    assert build.superseded.count() == sum(len(v) - 1 for v in groups.values())
