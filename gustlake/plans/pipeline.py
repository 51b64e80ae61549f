"""The whole job: landing files to raw, raw to silver, silver to gold.

Each layer is rebuilt from the whole layer below it, so late and restated
readings are absorbed on the next run. Every hand-over between layers goes
through a written table, which also cuts the lineage. Readers see all tables
of a run at once, when the last of them is written. To apply late readings
without rebuilding all history, see :mod:`gustlake.plans.refresh`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gustlake.operators import anomaly, gaps
from gustlake.plans import gold as gold_plan
from gustlake.plans import silver as silver_plan
from gustlake.plans.silver import SilverBuild, SilverOutputs
from gustlake.session import remove_own_folder, scratch_path
from gustlake.sources import tables
from gustlake.spec import FeedSpec
from gustlake.streaming import ingest


@dataclass(frozen=True)
class Layers:
    """Catalog namespaces of the three layers and the raw table's name.

    New namespaces lie where the catalog puts them, or below ``location``.
    """

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    catalog: str | None = None
    raw_table: str = "wind_turbine_raw"
    location: str | None = None

    def ensure(self, spark: SparkSession) -> None:
        tables.ensure_namespaces(
            spark, self.bronze, self.silver, self.gold, catalog=self.catalog, location_root=self.location
        )

    @property
    def raw(self) -> str:
        return tables.qualified(self.bronze, self.raw_table, self.catalog)


def write_silver(
    spark: SparkSession, raw: DataFrame, roster: DataFrame, spec: FeedSpec, layers: Layers, release: tables.Release | None = None
) -> SilverOutputs:
    """Rebuild the three silver tables from the whole raw history.

    Resolved rows are staged once in a scratch folder; measurements and rejects are written from them, and gaps are derived from
    the written measurements table. The scratch folder is removed once the
    three tables are written. Given a ``release``, the tables are left for the
    caller to publish with others.
    """
    layers.ensure(spark)
    spec = spec.started()
    stage = scratch_path(spark, "silver")
    build = SilverBuild(raw, roster, spec, stage)
    own = release or tables.Release(spark, layers.catalog)
    keep = lambda df, table: own.write(df, layers.silver, table, by="measurement_date")
    # Both read the staged rows. Written at once, one table's tasks fill the cores that the other's last ones leave idle.
    measured, rejected = build.measurements, build.rejects
    with ThreadPoolExecutor(1) as beside:
        rejects = beside.submit(inheritable_thread_target(spark)(keep), rejected, silver_plan.REJECT_TABLE)
        measurements = keep(measured, silver_plan.MEASUREMENT_TABLE)
        missing = keep(gaps.measurement_gaps(measurements, roster, spec), silver_plan.GAP_TABLE)
        rejects = rejects.result()
    remove_own_folder(spark, stage)
    if release:
        return SilverOutputs(measurements, rejects, missing)
    own.publish()
    return read_silver(spark, layers)


def read_silver(spark: SparkSession, layers: Layers) -> SilverOutputs:
    return SilverOutputs(
        tables.read_table(spark, layers.silver, silver_plan.MEASUREMENT_TABLE, layers.catalog),
        tables.read_table(spark, layers.silver, silver_plan.REJECT_TABLE, layers.catalog),
        tables.read_table(spark, layers.silver, silver_plan.GAP_TABLE, layers.catalog),
    )


def write_gold(
    spark: SparkSession,
    spec: FeedSpec,
    layers: Layers,
    hours: int | None = None,
    sigma: float | None = None,
    silver: SilverOutputs | None = None,
    release: tables.Release | None = None,
) -> DataFrame:
    """Rebuild both gold tables from the silver tables, by default those read by name.

    Returns every summary column followed by the anomaly columns. Both come
    from one scoring pass over the written summary, so no join is needed.
    Given a ``release``, the tables are left for the caller to publish with others.
    """
    layers.ensure(spark)
    spec = spec.started()
    s = silver or read_silver(spark, layers)
    summary = gold_plan.build_summary(s.measurements, s.rejects, s.gaps, spec, hours)
    own = release or tables.Release(spark, layers.catalog)
    written = own.write(summary, layers.gold, gold_plan.SUMMARY_TABLE)
    scored = anomaly.score(written, spec, sigma)
    own.write(scored.select(*anomaly.ANOMALY_COLUMNS), layers.gold, gold_plan.ANOMALY_TABLE)
    if not release:
        own.publish()
    return gold_plan.combined(scored, written.columns)


def rebuild(spark: SparkSession, raw: DataFrame, roster: DataFrame, spec: FeedSpec, layers: Layers) -> DataFrame:
    """Rebuild all five tables from the raw history and show them to readers together; return gold rows.

    If this fails, readers keep the tables of the run before.
    """
    layers.ensure(spark)
    spec = spec.started()
    release = tables.Release(spark, layers.catalog)
    silver = write_silver(spark, raw, roster, spec, layers, release)
    gold = write_gold(spark, spec, layers, silver=silver, release=release)
    release.publish()
    return gold


def run_end_to_end(
    spark: SparkSession,
    landing_root: str,
    roster: DataFrame,
    spec: FeedSpec,
    layers: Layers,
    checkpoint: str,
    relative_to: str | None = None,
    ingestion_time: datetime | None = None,
) -> DataFrame:
    """Ingest new and changed landing files, then rebuild silver and gold; return gold rows.

    The stream loads files it hasn't seen; files that were appended to since
    are then found by their modification times and loaded again whole. All
    rows and tables of the run carry one run id and one time, new ones unless
    the spec sets them.
    """
    layers.ensure(spark)
    spec = spec.started()
    ingestion_time = ingestion_time or spec.as_of
    ingest.ingest_landing(
        spark, landing_root, layers.raw, checkpoint, spec, spec.run_id, relative_to, ingestion_time
    )
    ingest.reingest_changed(spark, landing_root, layers.raw, spec, spec.run_id, relative_to, ingestion_time)
    return rebuild(spark, spark.table(layers.raw), roster, spec, layers)


def reingest_and_rebuild(
    spark: SparkSession,
    landing_root: str,
    roster: DataFrame,
    spec: FeedSpec,
    layers: Layers,
    run_id: str,
    relative_to: str | None = None,
    ingestion_time: datetime | None = None,
) -> SilverOutputs:
    """Reload new and changed landing files whole, then rebuild silver from all raw rows."""
    layers.ensure(spark)
    ingest.reingest_changed(spark, landing_root, layers.raw, spec, run_id, relative_to, ingestion_time)
    return write_silver(spark, spark.table(layers.raw), roster, spec, layers)
