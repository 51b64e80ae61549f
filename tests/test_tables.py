"""Tables are replaced whole, together or by day, and a failure leaves readers what they had."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gustlake.sources import tables

DAYS = [date(2026, 2, d) for d in range(1, 5)]


def failing(df):
    """The same rows, except that computing them fails."""
    return df.withColumn("id", F.when(F.rand() >= 0, F.raise_error(F.lit("broken on purpose"))).otherwise(F.col("id")).cast("long"))


def rows(spark, name):
    return sorted(map(tuple, spark.table(name).collect()))


def test_failed_write_leaves_the_old_table_and_the_next_one_recovers(spark):
    tables.ensure_namespaces(spark, "replace_t1")
    tables.overwrite_table(spark.range(3), "replace_t1", "t")
    before = spark.table("replace_t1.t")
    for _ in range(2):
        with pytest.raises(Exception, match="broken on purpose"):
            tables.overwrite_table(failing(spark.range(9)), "replace_t1", "t")
        assert rows(spark, "replace_t1.t") == [(0,), (1,), (2,)]
    tables.overwrite_table(spark.range(2).withColumn("more", F.lit("x")), "replace_t1", "t")
    assert rows(spark, "replace_t1.t") == [(0, "x"), (1, "x")]
    # A reader that began before the switch can finish.
    assert before.count() == 3
    tables.overwrite_table(spark.range(1), "replace_t1", "t")
    assert spark.table("replace_t1.t").columns == ["id"]


def test_plain_table_is_taken_over(spark):
    tables.ensure_namespaces(spark, "replace_t2")
    spark.range(4).write.saveAsTable("replace_t2.t")
    with pytest.raises(Exception, match="broken on purpose"):
        tables.overwrite_table(failing(spark.range(9)), "replace_t2", "t")
    assert spark.table("replace_t2.t").count() == 4
    tables.overwrite_table(spark.range(5), "replace_t2", "t")
    assert spark.table("replace_t2.t").count() == 5


def test_tables_of_a_release_change_together(spark):
    tables.ensure_namespaces(spark, "replace_t3", "order_t4")
    names = [("replace_t3", "one"), ("order_t4", "group")]

    def release(n):
        found = tables.Release(spark)
        for namespace, table in names:
            found.write(spark.range(n).withColumn(f"in_{n}", F.lit(n)), namespace, table)
        return found

    counts = lambda: [tables.read_table(spark, *name).count() for name in names]
    release(1).publish()
    unpublished = release(2)
    assert counts() == [1, 1]

    # Stopped after each statement in turn: readers have all tables of one release, and a later one goes through.
    seen, sql = [], spark.sql
    for stop in range(12):
        done = []

        class Stopping:
            catalog, table = spark.catalog, staticmethod(spark.table)

            @staticmethod
            def sql(text):
                if text.startswith(("ALTER", "CREATE")):
                    if len(done) == stop:
                        raise InterruptedError
                    done.append(text)
                return sql(text)

        unpublished._spark = Stopping
        try:
            unpublished.publish()
        except InterruptedError:
            seen.append(counts())
            release(1).publish()
            assert counts() == [1, 1]
            unpublished = release(2)
        else:
            break
    assert counts() == [2, 2] and [1, 1] in seen and [2, 2] in seen and all(a == b for a, b in seen)
    assert tables.read_table(spark, *names[1]).columns == ["id", "in_2"]


def test_one_day_is_read_and_replaced_alone(spark):
    tables.ensure_namespaces(spark, "replace_t5")
    day = F.element_at(F.array(*map(F.lit, DAYS)), (F.col("id") % 4 + 1).cast("int"))
    tables.overwrite_table(spark.range(40).select(day.alias("day"), "id"), "replace_t5", "t", by="day")
    stored = spark.table("replace_t5.t")
    assert stored.columns == ["day", "id"]
    one = stored.where(F.col("day") == DAYS[1])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    files = lambda df: {r[0] for r in df.select("_metadata.file_path").distinct().collect()}
    physical = spark.table(tables.stored_table(spark, "replace_t5", "t"))
    before = files(physical.where(F.col("day") == DAYS[0]))
    new = spark.createDataFrame([(DAYS[1], 100)], "day date, id long")
    tables.replace_partitions(new, DAYS[1:3], tables.stored_table(spark, "replace_t5", "t"), "day")
    got = spark.table("replace_t5.t").groupBy("day").count().collect()
    assert {r["day"]: r["count"] for r in got} == {DAYS[0]: 10, DAYS[1]: 1, DAYS[3]: 10}
    assert files(spark.table(tables.stored_table(spark, "replace_t5", "t")).where(F.col("day") == DAYS[0])) == before
