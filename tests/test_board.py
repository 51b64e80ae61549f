"""The live board equals one worked out from all rows, however they arrive."""

import shutil

from gustlake.plans import jobs

from .helpers import TURBINES, naive, raw_rows, roster, utc

LOAD_1, LOAD_2 = utc(2022, 3, 1, 2), utc(2022, 3, 2)
FILE = "/landing/data_group_1.csv"


def test_streamed_jobs_read_a_raw_table_of_one_file_or_of_many(spark, tmp_path):
    rows = [(f"2022-03-01 0{h}:00:00", "1", "5", "10", str(h), FILE, LOAD_1) for h in range(6)]
    raw = raw_rows(spark, rows)
    many, one = tmp_path / "many", tmp_path / "one"
    raw.repartition(3).write.parquet(str(many / "turbine_raw.parquet"))
    raw.coalesce(1).write.parquet(str(tmp_path / "written"))
    one.mkdir()
    shutil.copy(next((tmp_path / "written").glob("*.parquet")), one / "turbine_raw.parquet")
    for folder in (many, one):
        roster(spark, 1).selectExpr("*", "'T' AS turbine_name").write.parquet(str(folder / "turbine_roster.parquet"))
        assert sorted(jobs.stream_append_sink(spark, str(folder)).collect()) == sorted(raw.collect())
        (status,) = jobs.live_turbine_status(spark, str(folder)).collect()
        assert (naive(status["last_timestamp"]).hour, status["power_output"]) == (5, 5.0)
