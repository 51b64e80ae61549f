"""Catalog tables for the three layers: namespaces, scans, and sinks that replace tables safely."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Back-quote one identifier part, doubling any back-quote inside it."""
    return "`" + name.replace("`", "``") + "`"


def qualified(namespace: str, table: str, catalog: str | None = None) -> str:
    parts = ([catalog] if catalog else []) + [namespace, table]
    return ".".join(quote_identifier(p) for p in parts)


def ensure_namespaces(
    spark: SparkSession, *namespaces: str, catalog: str | None = None, location_root: str | None = None
) -> None:
    """Create each namespace unless it exists; running twice is no error.

    With ``location_root`` a new namespace keeps its tables in
    ``<location_root>/<namespace>.db``; an existing one keeps its location.
    """
    for ns in namespaces:
        parts = ([catalog] if catalog else []) + [ns]
        statement = "CREATE NAMESPACE IF NOT EXISTS " + ".".join(quote_identifier(p) for p in parts)
        if location_root:
            statement += " LOCATION " + _string_literal(f"{location_root.rstrip('/')}/{ns}.db")
        spark.sql(statement)


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_table(spark: SparkSession, namespace: str, table: str, catalog: str | None = None) -> DataFrame:
    """Scan a whole layer table by its qualified name."""
    return spark.table(qualified(namespace, table, catalog))


class Release:
    """Tables that are written one after another and then shown to readers together.

    Behind each table's name is a view of one of two stored tables. A release
    writes to the one that readers don't use, with whatever schema the new data
    have, and then changes the views. A run that fails before that leaves
    everything as it was, and the next one writes over what it left. Whoever
    still reads the previous tables can go on until the next release but one.
    """

    def __init__(self, spark: SparkSession, catalog: str | None = None):
        self._spark, self._catalog = spark, catalog
        self._written: dict[tuple[str, str], str] = {}

    def write(self, df: DataFrame, namespace: str, table: str, fmt: str = "parquet", by: str | None = None) -> DataFrame:
        """Store the table's next contents, in a folder for each value of ``by``, and return them read back."""
        spark, live = self._spark, stored_table(self._spark, namespace, table, self._catalog)
        first, second = (qualified(namespace, f"{table}__{slot}", self._catalog) for slot in "ab")
        name = second if live == first else first
        columns = [c for c in df.columns if c != by] + ([by] if by else [])
        # Made empty first: if the write fails, its leftovers belong to a table that the next run can drop.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        empty = spark.createDataFrame([], df.select(*map(quote_identifier, columns)).schema).write.format(fmt)
        (empty.partitionBy(by) if by else empty).saveAsTable(name)
        _evenly(df, by).select(*map(quote_identifier, columns)).write.insertInto(name)
        self._written[namespace, table] = ", ".join(map(quote_identifier, df.columns)) + f" FROM {name}"
        return spark.table(name).select(*map(quote_identifier, df.columns))

    def publish(self) -> None:
        """Show readers all tables written, by one statement if there are several."""
        views = {qualified(*key, self._catalog): f"SELECT {what}" for key, what in self._written.items()}
        known = [key for key in self._written if stored_table(self._spark, *key, self._catalog)]
        if len(known) > 1:
            # All views first look at one switch, which is then turned.
            switch = qualified(known[0][0], f"{known[0][1]}__switch", self._catalog)
            self._spark.sql(f"CREATE OR REPLACE VIEW {switch} AS SELECT false AS turned")
            for key in known:
                name, what = qualified(*key, self._catalog), self._written[key]
                columns = [quote_identifier(c) for c in self._spark.table(name).columns]
                have = {quote_identifier(c) for c in self._spark.table(what.rpartition(" FROM ")[2]).columns}
                new = ", ".join(c if c in have else f"NULL AS {c}" for c in columns)
                self._spark.sql(
                    f"ALTER VIEW {name} AS SELECT {', '.join(columns)} FROM {stored_table(self._spark, *key, self._catalog)}"
                    f" WHERE NOT (SELECT turned FROM {switch}) UNION ALL SELECT {new}"
                    f" FROM {what.rpartition(' FROM ')[2]} WHERE (SELECT turned FROM {switch})"
                )
            self._spark.sql(f"ALTER VIEW {switch} AS SELECT true AS turned")
        for name, select in views.items():
            verb = "ALTER" if self._spark.catalog.tableExists(name) else "CREATE"
            self._spark.sql(f"{verb} VIEW {name} AS {select}")
        self._written = {}


def stored_table(spark: SparkSession, namespace: str, table: str, catalog: str | None = None) -> str | None:
    """The stored table that readers of this name see now; None if there is none.

    A plain table of this name, from before it was released for the first
    time, is put behind a view.
    """
    name = qualified(namespace, table, catalog)
    if not spark.catalog.tableExists(name):
        return None
    if spark.catalog.getTable(name).tableType != "VIEW":
        first = qualified(namespace, f"{table}__a", catalog)
        spark.sql(f"ALTER TABLE {name} RENAME TO {first}")
        spark.sql(f"CREATE VIEW {name} AS SELECT * FROM {first}")
        return first
    text = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'View Text'").first()["data_type"]
    sources = re.findall(r" FROM ((?:`(?:[^`]|``)+`\.?)+)", text)
    # A release that stopped halfway left (previous, switch, next, switch).
    turned = len(sources) > 1 and spark.table(sources[1]).first()["turned"]
    return sources[2] if turned else sources[0]


def _evenly(df: DataFrame, by: str | None) -> DataFrame:
    """The same rows, dealt out so that each value of ``by`` is written in few files of even size."""
    return df.hint("rebalance", F.col(quote_identifier(by))) if by else df


def add_rows(df: DataFrame, name: str) -> None:
    """Add rows to a stored table, matched by column name."""
    df.select(*map(quote_identifier, df.sparkSession.table(name).columns)).write.insertInto(name)


def overwrite_table(
    df: DataFrame, namespace: str, table: str, catalog: str | None = None, fmt: str = "parquet", by: str | None = None
) -> None:
    """Replace a table's data and schema in one statement, once the new data are written."""
    release = Release(df.sparkSession, catalog)
    release.write(df, namespace, table, fmt, by)
    release.publish()


def replace_partitions(df: DataFrame, values: Sequence, name: str, by: str) -> None:
    """Replace the partitions with these values of ``by`` in a stored table by the rows of ``df``, which has no others.

    All other partitions' files stay as they are. ``df`` must not read the
    table itself. Partitions are replaced one by one, so if this fails midway,
    run it again.
    """
    spark = df.sparkSession
    columns = [*(c for c in df.columns if c != by), by]
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    # Writers to catalog tables take this from the session only.
    spark.conf.set(mode, "dynamic")
    try:
        _evenly(df, by).select(*map(quote_identifier, columns)).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(mode, before)
    left = {row[0] for row in df.select(by).distinct().collect()}
    nothing = df.limit(0).select(*(quote_identifier(c) for c in spark.table(name).columns if c != by))
    for value in set(values) - left:
        into = f"{name} PARTITION ({quote_identifier(by)} = {_string_literal(str(value))})"
        spark.sql(f"INSERT OVERWRITE {into} SELECT * FROM {{nothing}}", nothing=nothing)


def save_table(df: DataFrame, namespace: str, table: str, catalog: str | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` as a managed table that can be appended to, replacing any table of that name.

    An external table of that name is only unregistered first, so the files it
    pointed at are never overwritten.
    """
    spark = df.sparkSession
    name = qualified(namespace, table, catalog)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    df.write.saveAsTable(name, format=fmt, mode="overwrite")


def register_files_as_table(
    spark: SparkSession, path: str, namespace: str, table: str, fmt: str = "parquet", catalog: str | None = None
) -> DataFrame:
    """Expose existing files under a catalog name without copying them.

    A missing table is created as an external table over ``path``; an external
    table is pointed at ``path``; a managed table is replaced by a copy. The
    result is the table read back by its qualified name.
    """
    name = qualified(namespace, table, catalog)
    literal = _string_literal(path)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION {literal}")
    elif spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql(f"ALTER TABLE {name} SET LOCATION {literal}")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        save_table(spark.read.format(fmt).load(path), namespace, table, catalog, fmt)
    return spark.table(name)
