"""Removal of lines that many documents share, such as menus and legal notices; the last document keeps them.

What has been seen is kept in runs: tables of line hashes, sorted and bucketed by hash, each line in one
run only. A new batch of documents is merged against the runs. Lines that no run has form a run of their
own, and of the others only the new counts are noted. Runs of one level are merged into one of the next
as soon as there are `FAN_IN` of them, so however many batches come, few runs have to be looked through.

Lines are compared without white space around them and with A-Z lower-cased. Only lines of at least
`characters` code points in at least `documents` documents go.

Everything is a DataFrame expression. Equal lines are counted within each task before they are shuffled.
The few lines that more than a ten-thousandth of all places have, of which there can be at most ten
thousand, are sent to all tasks, so no task gets all documents that share a line.

Defined results: a null or empty text is one empty line; of rows that share an id each counts as a document,
and all of them keep a line if theirs is the largest id; documents without an id come before all others; an
empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustlake.llm.staging import staged
from gustlake.session import materialize, remove_own_folder, scratch_path

#: Batches that a whole table is dealt to.
BATCHES = 4
#: Runs of one level that are merged into one of the next.
FAN_IN = 2
#: A line in more than one of so many places is handled apart.
COMMON = 10_000
_SPACES = " \t\n\x0b\x0c\r"
_LINE = ["line", "check"]


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(text: Column, characters: int) -> Column:
    """For each line of the text a struct (line, check) of 96 bits, or null if it is too short to be compared."""

    def hashed(key: Column) -> Column:
        return F.when(F.length(key) >= characters, F.struct(F.xxhash64(key).alias("line"), F.hash(key).alias("check")))

    key = lambda line: F.translate(F.btrim(line, F.lit(_SPACES)), ascii_uppercase, ascii_lowercase)
    return F.transform(_lines(text), lambda line: F.when(F.length(line) >= characters, _bind(key(line), hashed)))


class LineRuns:
    """The lines of all batches so far, each with the documents that have it and the largest of their ids."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folder = spark, scratch_path(spark, "line-runs")
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[list[str]] = []
        self._seen_again: list[DataFrame] = []

    def _write(self, lines: DataFrame) -> str:
        """A new run: one file for each bucket, sorted by line."""
        name = f"line_run_{uuid.uuid4().hex}"
        writer = lines.repartition(self._buckets, *_LINE).write.bucketBy(self._buckets, *_LINE).sortBy(*_LINE)
        writer.option("path", f"{self._folder}/{name}").saveAsTable(name)
        return name

    def _put(self, run: str, level: int) -> None:
        """Add a run to a level, and merge the level into the next one if it is full."""
        if level == len(self._levels):
            self._levels.append([])
        runs = self._levels[level]
        runs.append(run)
        if len(runs) == FAN_IN:
            merged = self._spark.table(runs[0])
            for other in runs[1:]:
                merged = merged.union(self._spark.table(other))
            self._put(self._write(merged), level + 1)
            self._drop(runs)
            self._levels[level] = []

    def _drop(self, runs: list[str]) -> None:
        for run in runs:
            self._spark.sql(f"DROP TABLE {run}")
            remove_own_folder(self._spark, f"{self._folder}/{run}")

    def _runs(self) -> list[str]:
        return [run for level in self._levels for run in level]

    def add(self, documents: DataFrame) -> None:
        """Take in a batch of (id, hashes), where hashes holds what `line_hashes` gives."""
        lines = documents.select("id", F.inline(F.array_distinct(F.array_compact("hashes"))))
        batch = lines.groupBy(*_LINE).agg(F.count("*").alias("documents"), F.max("id").alias("last"))
        known = self._runs()
        if known:
            own = self._write(batch)
            new = self._spark.table(own)
            for run in known:
                there = self._spark.table(run)
                new = new.join(there.hint("merge"), _LINE, "left_anti")
                again = self._spark.table(own).join(there.hint("merge"), _LINE, "left_semi")
                self._seen_again.append(materialize(again, scratch_path(self._spark, "line-runs")))
            run = self._write(new)
            self._drop([own])
        else:
            run = self._write(batch)
        self._put(run, 0)

    def shared(self, documents: int) -> DataFrame:
        """(line, check, documents, last) of the lines that so many documents have."""
        lines = self._spark.table(self._runs()[0])
        for more in [*map(self._spark.table, self._runs()[1:]), *self._seen_again]:
            lines = lines.union(more)
        total = lines.groupBy(*_LINE).agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))
        return total.where(F.col("documents") >= documents)

    def close(self) -> None:
        self._drop(self._runs())
        self._levels = []


def _places(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """(id, version, gone): the places of the lines that each document loses, in order."""
    shared = shared.withColumnsRenamed({"line": "shared_line", "check": "shared_check"})
    all_places = shared.agg(F.sum("documents")).first()[0] or 0
    common = shared.where(F.col("documents") * COMMON > all_places)
    rare = shared.where(F.col("documents") * COMMON <= all_places)
    lines = rows.select("id", "version", F.posexplode("hashes").alias("place", "hash")).where("hash is not null")
    lines = lines.select("id", "version", "place", "hash.line", "hash.check")
    same = (F.col("line") == F.col("shared_line")) & (F.col("check") == F.col("shared_check"))
    found = lines.join(F.broadcast(common), same).unionByName(
        lines.join(F.broadcast(common), same, "left_anti").join(rare, same)
    )
    lost = found.where(~F.col("id").eqNullSafe(F.col("last")))
    return lost.groupBy("id", "version").agg(F.sort_array(F.collect_set("place")).alias("gone"))


def _without(lines: Column, gone: Column) -> Column:
    """The lines whose places aren't in `gone`, as one text."""
    start = lambda i: F.when(i > 0, F.get(gone, i - 1) + 1).otherwise(0)
    end = lambda i: F.coalesce(F.get(gone, i), F.size(lines))
    stretches = F.transform(F.sequence(F.lit(0), F.size(gone)), lambda i: F.slice(lines, start(i) + 1, end(i) - start(i)))
    return F.array_join(F.flatten(stretches), "\n")


def without_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", characters: int = 40, documents: int = 5
) -> DataFrame:
    """(id, n_lines, n_dropped, text) of every row; n_lines counts the lines before any is dropped."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
    batch = F.pmod(F.col("version"), F.lit(BATCHES)).cast("int")
    folder = scratch_path(spark, "line-hashes")
    hashed = texts.select("id", "version", line_hashes(F.col("text"), characters).alias("hashes"), batch.alias("batch"))
    hashed.write.partitionBy("batch").parquet(folder)
    rows = spark.read.schema(hashed.schema).parquet(folder)
    runs = LineRuns(spark)
    for number in range(BATCHES):
        runs.add(rows.where(F.col("batch") == number))
    shared = staged(runs.shared(documents))
    runs.close()
    gone = staged(_places(rows, shared)).withColumnsRenamed({"id": "gone_id", "version": "gone_version"})
    remove_own_folder(spark, folder)
    same = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("version") == F.col("gone_version"))
    whole = F.coalesce(F.col("text"), F.lit(""))
    return texts.join(gone, same, "left").select(
        F.col("id").alias(id_col),
        F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), whole).otherwise(_bind(_lines(F.col("text")), lambda lines: _without(lines, F.col("gone")))).alias("text"),
    )
