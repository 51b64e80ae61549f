"""Ready-made jobs over a folder of Parquet tables.

Each job takes a Spark session and the folder that holds ``turbine_raw``,
``turbine_roster`` and ``landing_lines`` (one Parquet dataset each), runs one
step of the turbine pipeline over the whole tables and returns a DataFrame.
Jobs that stand for a pipeline write also replace the named layer table and
return that table read back. Like every entry point of the pipeline, a job
pins the session time zone to UTC, so returned timestamps read as UTC.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustlake.functions.text import expected_group, file_group
from gustlake.operators import anomaly, gaps, parse, reports, rules, summary
from gustlake.operators.impute import fill_column
from gustlake.operators.rules import ERRORS
from gustlake.plans import gold as gold_plan
from gustlake.plans import pipeline
from gustlake.plans import silver as silver_plan
from gustlake.plans.silver import SilverBuild
from gustlake.session import layer_root, scratch_path, use_utc
from gustlake.sources import landing, tables
from gustlake.streaming import board, ingest
from gustlake.spec import TURBINES, FeedSpec

RAW_COLUMNS = (
    "timestamp",
    "turbine_id",
    "wind_speed",
    "wind_direction",
    "power_output",
    "_rescued_data",
    "source_file",
    "source_file_modified_at",
    "ingestion_timestamp",
    "pipeline_run_id",
)
LAYERS = pipeline.Layers()
BRONZE, SILVER, GOLD = LAYERS.bronze, LAYERS.silver, LAYERS.gold
RAW_TABLE = LAYERS.raw_table
# A fixed run, so that a step that is explored twice gives the same rows.
SPEC = TURBINES.with_options(run_id="run-0001", as_of=datetime(2026, 3, 1, tzinfo=timezone.utc))


def session_layers(spark: SparkSession) -> pipeline.Layers:
    """The layers these jobs write: scratch tables that last as long as the session."""
    return replace(LAYERS, location=layer_root(spark))


def _layers(spark: SparkSession, *namespaces: str) -> None:
    tables.ensure_namespaces(spark, *namespaces, catalog=LAYERS.catalog, location_root=layer_root(spark))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(folder, "turbine_raw"))


def read_roster(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "turbine_roster"))


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(folder, "landing_lines"))


def silver_build_for(spark: SparkSession, folder: str, spec: FeedSpec = SPEC) -> SilverBuild:
    """A lazy silver build over the folder's tables."""
    return SilverBuild(read_raw(spark, folder), read_roster(spark, folder), spec)


# ---------------------------------------------------------------- parsing


def _raw_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rows, original ten columns intact, alongside parsed values."""
    keep = {c: f"_in_{c}" for c in RAW_COLUMNS}
    return parse.parse_typed_values(parse.conform_raw_columns(read_raw(spark, folder), SPEC, keep), SPEC)


def _raw_with_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The same with the codes of the rules that fire."""
    fleet = rules.roster_size(read_roster(spark, folder), SPEC.entity)
    return rules.with_validation_errors(_raw_parsed(spark, folder), SPEC, fleet)


def _original_columns() -> list:
    return [F.col(f"_in_{c}").alias(c) for c in RAW_COLUMNS]


def conform_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    return silver_build_for(spark, folder).conformed


def parse_typed_values(spark: SparkSession, folder: str) -> DataFrame:
    b = silver_build_for(spark, folder)
    return b.parsed.select(
        *(f"raw_{f}" for f in SPEC.raw_fields),
        "timestamp",
        "measurement_date",
        "turbine_id",
        *(m.original for m in SPEC.measures),
    )


def source_group_from_file(spark: SparkSession, folder: str) -> DataFrame:
    files = read_raw(spark, folder).select("source_file").distinct()
    return files.select("source_file", file_group("source_file", SPEC.file_pattern).alias("source_group_id"))


def expected_source_group(spark: SparkSession, folder: str) -> DataFrame:
    ids = silver_build_for(spark, folder).parsed.select("turbine_id").where(F.col("turbine_id").isNotNull())
    distinct = ids.distinct()
    return distinct.select(
        "turbine_id", expected_group("turbine_id", SPEC.entities_per_file).alias("expected_source_group_id")
    )


def _rule_rows(spark: SparkSession, folder: str, code: str) -> DataFrame:
    fleet = rules.roster_size(read_roster(spark, folder), SPEC.entity)
    fired = rules.rule_condition(SPEC, fleet, code)
    return _raw_parsed(spark, folder).where(fired).select(*_original_columns())


def rule_invalid_timestamp(spark, folder):
    return _rule_rows(spark, folder, "invalid_timestamp")


def rule_timestamp_not_on_hour(spark, folder):
    return _rule_rows(spark, folder, "timestamp_not_on_hour")


def rule_invalid_turbine_id(spark, folder):
    return _rule_rows(spark, folder, "invalid_turbine_id")


def rule_invalid_source_file(spark, folder):
    return _rule_rows(spark, folder, "invalid_source_file")


def rule_turbine_file_mismatch(spark, folder):
    return _rule_rows(spark, folder, "turbine_file_mismatch")


def rule_invalid_wind_speed(spark, folder):
    return _rule_rows(spark, folder, "invalid_wind_speed")


def rule_wind_speed_out_of_range(spark, folder):
    return _rule_rows(spark, folder, "wind_speed_out_of_range")


def rule_invalid_wind_direction(spark, folder):
    return _rule_rows(spark, folder, "invalid_wind_direction")


def rule_wind_direction_out_of_range(spark, folder):
    return _rule_rows(spark, folder, "wind_direction_out_of_range")


def rule_invalid_power_output(spark, folder):
    return _rule_rows(spark, folder, "invalid_power_output")


def rule_power_output_out_of_range(spark, folder):
    return _rule_rows(spark, folder, "power_output_out_of_range")


def rule_rescued_data_present(spark, folder):
    return _rule_rows(spark, folder, "rescued_data_present")


def collect_validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    validated = _raw_with_codes(spark, folder)
    return validated.select(*_original_columns(), ERRORS)


def split_valid_rejected(spark: SparkSession, folder: str) -> DataFrame:
    validated = _raw_with_codes(spark, folder)
    route = F.when(F.size(ERRORS) == 0, F.lit("candidate")).otherwise(F.lit("rejected"))
    return validated.select(*_original_columns(), route.alias("route"))


# ---------------------------------------------------------------- dedupe and imputation


def dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    w = silver_build_for(spark, folder).winners
    return w.select(
        "timestamp",
        "turbine_id",
        *(f"raw_{f}" for f in SPEC.raw_fields),
        "source_file",
        "ingestion_timestamp",
        "source_file_modified_at",
    )


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return silver_build_for(spark, folder).winners.select("timestamp", "turbine_id", "duplicate_count")


def superseded_rejects(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_build_for(spark, folder).superseded
    return s.select(
        "timestamp",
        "turbine_id",
        *(f"raw_{f}" for f in SPEC.raw_fields),
        "source_file",
        "ingestion_timestamp",
        *(m.original for m in SPEC.measures),
        ERRORS,
    )


def turbine_day_median(spark: SparkSession, folder: str) -> DataFrame:
    d = silver_build_for(spark, folder).day_fill_values
    return d.select("turbine_id", "measurement_date", "median_wind_speed", "median_power_output")


def circular_mean_direction(spark: SparkSession, folder: str) -> DataFrame:
    d = silver_build_for(spark, folder).day_fill_values
    return d.select("turbine_id", "measurement_date", fill_column(SPEC.measure("wind_direction")))


def impute_and_flag(spark: SparkSession, folder: str) -> DataFrame:
    i = silver_build_for(spark, folder).imputed
    return i.select(
        "timestamp",
        "turbine_id",
        *(m.name for m in SPEC.measures),
        *(m.imputed_flag for m in SPEC.measures),
    )


def reject_unimputable(spark: SparkSession, folder: str) -> DataFrame:
    u = silver_build_for(spark, folder).unimputable
    return u.select("timestamp", "turbine_id", *(m.name for m in SPEC.measures), ERRORS)


# ---------------------------------------------------------------- silver tables


def clean_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Build and replace the measurements table; return it."""
    _layers(spark, SILVER)
    tables.overwrite_table(silver_build_for(spark, folder).measurements, SILVER, silver_plan.MEASUREMENT_TABLE)
    return tables.read_table(spark, SILVER, silver_plan.MEASUREMENT_TABLE)


def reject_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build and replace the rejects table; return it."""
    _layers(spark, SILVER)
    tables.overwrite_table(silver_build_for(spark, folder).rejects, SILVER, silver_plan.REJECT_TABLE)
    return tables.read_table(spark, SILVER, silver_plan.REJECT_TABLE)


def hour_spine(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.hour_spine(_staged_silver(spark, folder, "timestamp").measurements, SPEC)


def expected_grid(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.expected_grid(_staged_silver(spark, folder, "timestamp").measurements, read_roster(spark, folder), SPEC)


def measurement_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Build and replace the gaps table; return it."""
    _layers(spark, SILVER)
    tables.overwrite_table(_staged_silver(spark, folder, "timestamp", "turbine_id").gaps, SILVER, silver_plan.GAP_TABLE)
    return tables.read_table(spark, SILVER, silver_plan.GAP_TABLE)


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw table by name, rebuild all silver tables, return them tagged."""
    layers = session_layers(spark)
    layers.ensure(spark)
    raw = tables.register_files_as_table(spark, table_path(folder, "turbine_raw"), BRONZE, RAW_TABLE)
    outputs = pipeline.write_silver(spark, raw, read_roster(spark, folder), SPEC, layers)
    return silver_plan.tagged_union(outputs, SPEC)


# ---------------------------------------------------------------- gold


# What a turbine's hours and power are worked out from.
POWER = ("timestamp", "turbine_id", "power_output")


def _staged_silver(spark: SparkSession, folder: str, *columns: str) -> silver_plan.StagedOutputs:
    """Silver outputs with these columns or all, read from rows that are written once to a fresh scratch folder."""
    stage = scratch_path(spark, "silver")
    return SilverBuild(read_raw(spark, folder), read_roster(spark, folder), SPEC, stage, columns=columns or None).staged_outputs()


def window_power_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summary.window_power_stats(_staged_silver(spark, folder, *POWER).measurements, SPEC)


def window_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summary.window_reject_counts(_staged_silver(spark, folder, "timestamp", "turbine_id").rejects, SPEC)


def window_gap_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summary.window_gap_counts(_staged_silver(spark, folder, "timestamp", "turbine_id").gaps, SPEC)


def window_key_alignment(spark: SparkSession, folder: str) -> DataFrame:
    s = _staged_silver(spark, folder, *POWER)
    return summary.aligned_window_stats(s.measurements, s.rejects, s.gaps, SPEC)


def _summary(spark: SparkSession, folder: str, hours: int | None = None) -> DataFrame:
    s = _staged_silver(spark, folder, *POWER)
    return gold_plan.build_summary(s.measurements, s.rejects, s.gaps, SPEC, hours)


def power_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build and replace the daily summary table; return it."""
    _layers(spark, GOLD)
    tables.overwrite_table(_summary(spark, folder), GOLD, gold_plan.SUMMARY_TABLE)
    return tables.read_table(spark, GOLD, gold_plan.SUMMARY_TABLE)


def power_summary_5h(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder, hours=5)


def farm_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.farm_window_stats(_summary(spark, folder))


def sigma_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    farm = anomaly.farm_window_stats(_summary(spark, folder))
    lower, upper = anomaly.thresholds(SPEC.sigma)
    return farm.select(
        "window_start", "window_end", lower.alias("lower_threshold_mw"), upper.alias("upper_threshold_mw")
    )


def z_score(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.score(_summary(spark, folder), SPEC).select("window_start", "window_end", "turbine_id", "z_score")


def anomaly_flag(spark: SparkSession, folder: str) -> DataFrame:
    scored = anomaly.score(_summary(spark, folder), SPEC)
    return scored.select("window_start", "window_end", "turbine_id", "is_anomaly")


def power_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Build and replace the anomaly table; return it."""
    _layers(spark, GOLD)
    tables.overwrite_table(anomaly.power_anomalies(_summary(spark, folder), SPEC), GOLD, gold_plan.ANOMALY_TABLE)
    return tables.read_table(spark, GOLD, gold_plan.ANOMALY_TABLE)


def power_anomalies_sigma_3(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.power_anomalies(_summary(spark, folder), SPEC, sigma=3.0)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver from the raw table, then both gold tables from silver by name."""
    layers = session_layers(spark)
    layers.ensure(spark)
    raw = tables.register_files_as_table(spark, table_path(folder, "turbine_raw"), BRONZE, RAW_TABLE)
    pipeline.write_silver(spark, raw, read_roster(spark, folder), SPEC, layers)
    return pipeline.write_gold(spark, SPEC, layers)


def strayed_turbines_daily(spark: SparkSession, folder: str) -> DataFrame:
    # A turbine-day without measurements never strays, so rejects and gaps aren't needed.
    daily = summary.window_power_stats(_staged_silver(spark, folder, *POWER).measurements, SPEC)
    return anomaly.power_anomalies(daily, SPEC).where("is_anomaly").select(
        "window_start", "turbine_id", anomaly.MEAN, anomaly.FARM_MEAN, "z_score"
    )


# ---------------------------------------------------------------- reports


def evaluation_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.evaluation_status_counts(anomaly.power_anomalies(_summary(spark, folder), SPEC))


def imputation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.imputation_counts(_staged_silver(spark, folder, *(m.imputed_flag for m in SPEC.measures)).measurements, SPEC)


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reject_reason_counts(_staged_silver(spark, folder, ERRORS).rejects)


def bronze_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    s = _staged_silver(spark, folder, "source_file")
    return reports.row_accounting(read_raw(spark, folder), s.measurements, s.rejects)


LATE_LOAD_CUTOFF = datetime(2026, 2, 8, tzinfo=timezone.utc)


def late_load_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Clean hours a full rebuild restates compared with a build of loads before 2026-02-08."""
    raw = read_raw(spark, folder)
    roster = read_roster(spark, folder)
    before = raw.where(F.col("ingestion_timestamp") < F.lit(LATE_LOAD_CUTOFF))
    a = SilverBuild(before, roster, SPEC).measurements
    b = SilverBuild(raw, roster, SPEC).measurements
    return reports.restatements(a, b, SPEC)



def fleet_daily_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: reporting turbines, measured and missing hours, availability, strays."""
    scored = anomaly.score(_summary(spark, folder), SPEC)
    return reports.fleet_availability(scored, read_roster(spark, folder), SPEC)


def turbine_week_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The power summary per week, from the daily summary table alone."""
    return summary.roll_up(power_summary(spark, folder), SPEC, 168)


def gateway_resend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which gateways send readings again, how often and how late."""
    return reports.resend_profile(_raw_parsed(spark, folder), SPEC, "_in_ingestion_timestamp")


def outage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each turbine's outages, and the energy probably lost."""
    s = _staged_silver(spark, folder, *POWER)
    return gaps.outages(s.measurements, s.rejects, read_roster(spark, folder), SPEC)


def sensor_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, turbines whose wind speed sensor reads higher or lower than its neighbours."""
    return reports.sensor_drift(_staged_silver(spark, folder, "timestamp", "turbine_id", "source_group_id", "wind_speed", "wind_speed_was_imputed").measurements, SPEC)


# What a turbine's power curve and its days are worked out from.
CURVE = ("turbine_id", "measurement_date", "wind_speed", "power_output", "wind_speed_was_imputed", "power_output_was_imputed")


def power_curve_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Turbine-days that made more or less energy than the turbine's own power curve promises."""
    return reports.curve_performance(_staged_silver(spark, folder, *CURVE).measurements, SPEC)


def energy_loss_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Which turbines to service first: those that lost most energy to outages and poor running."""
    s, roster = _staged_silver(spark, folder, "timestamp", *CURVE), read_roster(spark, folder)
    outages = gaps.outages(s.measurements, s.rejects, roster, SPEC)
    return reports.energy_losses(s.measurements, outages, reports.curve_performance(s.measurements, SPEC), roster, SPEC)


# ---------------------------------------------------------------- landing files and tables


def rescue_unexpected_data(spark: SparkSession, folder: str) -> DataFrame:
    """Which landing data lines carry data the five fields cannot hold."""
    return landing.classify_lines(read_landing_lines(spark, folder), SPEC)


def changed_file_reingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files that are new or changed since the raw table loaded them."""
    listing = landing.line_listing(read_landing_lines(spark, folder))
    return landing.changed_files(listing, read_raw(spark, folder))


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Save the raw rows as the bronze table and read them back by name."""
    _layers(spark, BRONZE)
    tables.save_table(read_raw(spark, folder), BRONZE, RAW_TABLE, LAYERS.catalog)
    return tables.read_table(spark, BRONZE, RAW_TABLE, LAYERS.catalog)


def _raw_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table as a stream, be it one file or a folder of files of any age."""
    schema = read_raw(spark, folder).schema
    # A file stream takes a single file only by a pattern.
    pattern = table_path(folder, "turbine_raw").removesuffix("parquet") + "{parquet}"
    return spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(pattern)


def live_turbine_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every turbine's latest valid reading and how long it has been silent, from a stream that is stopped and resumed."""
    _layers(spark, GOLD)
    table, checkpoint = "turbine_board_" + uuid.uuid4().hex[:12], scratch_path(spark, "board-checkpoint")
    roster = read_roster(spark, folder)
    for _ in range(2):
        board.update_board(_raw_stream(spark, folder), roster, SPEC, checkpoint, GOLD, table, LAYERS.catalog)
    return board.fleet_status(tables.read_table(spark, GOLD, table, LAYERS.catalog), roster, SPEC)


def stream_append_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw rows into a new table, stop, restart on the same checkpoint."""
    _layers(spark, BRONZE)
    table = tables.qualified(BRONZE, "wind_turbine_raw_stream_" + uuid.uuid4().hex[:12], LAYERS.catalog)
    checkpoint = scratch_path(spark, "raw-stream-checkpoint")
    for _ in range(2):
        ingest.run_available_now(_raw_stream(spark, folder), ingest.idempotent_table_sink(table, checkpoint), checkpoint, table)
    return spark.table(table).drop(ingest.LOAD)
