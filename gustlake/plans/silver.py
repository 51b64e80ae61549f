"""The cleaned layer: validated measurements, rejects with reasons, gaps.

Plan shape, per raw row:

1. conform, parse and validate: one narrow projection over the Parquet scan;
2. one shuffle by entity and date, rule rejects included;
3. copies of a reading are numbered, and missing measures filled from the day;
4. each row is a measurement or a reject with its codes;
5. gaps: per-entity runs over the measurements.

Without a stage folder everything is lazy. With one, the rows of step 4 are
written there once, and measurements and rejects are both read from them.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.functions.text import expected_group
from gustlake.operators import dedupe, gaps, impute, parse, rules
from gustlake.operators.rules import ERRORS
from gustlake.session import materialize
from gustlake.spec import FeedSpec

MEASUREMENT_TABLE = "wind_turbine_measurements"
REJECT_TABLE = "wind_turbine_measurement_rejects"
GAP_TABLE = "wind_turbine_measurement_gaps"


def measurement_columns(spec: FeedSpec) -> list[str]:
    return [
        spec.time,
        "measurement_date",
        spec.entity,
        "source_file",
        "source_group_id",
        "expected_source_group_id",
        *(m.name for m in spec.measures),
        *(m.imputed_flag for m in spec.measures),
        "duplicate_count",
        "ingestion_timestamp",
        "source_file_modified_at",
        "pipeline_run_id",
    ]


def reject_columns(spec: FeedSpec) -> list[str]:
    return [
        *(f"raw_{f}" for f in spec.raw_fields),
        spec.time,
        "measurement_date",
        spec.entity,
        "source_file",
        "source_group_id",
        "expected_source_group_id",
        *(m.original for m in spec.measures),
        *(m.name for m in spec.measures),
        ERRORS,
        "ingestion_timestamp",
        "source_file_modified_at",
        "rejected_at",
        "pipeline_run_id",
    ]


@dataclass(frozen=True)
class SilverOutputs:
    measurements: DataFrame
    rejects: DataFrame
    gaps: DataFrame


class SilverBuild:
    """Handles on every stage of the silver build for one raw table.

    Without ``stage`` every handle is lazy. With ``stage`` (a fresh folder, see
    :func:`gustlake.session.scratch_path`) the resolved rows are written there
    once, for measurements and rejects. With ``days``, rows of (entity,
    measurement_date), only the readings of those days are built. With
    ``columns``, measurements and rejects have no others, besides codes and
    constants; what isn't asked for is neither carried along nor written.
    """

    def __init__(
        self,
        raw: DataFrame,
        roster: DataFrame,
        spec: FeedSpec,
        stage: str | None = None,
        days: DataFrame | None = None,
        columns: Collection[str] | None = None,
    ):
        self.raw = raw
        self.days = days
        self.roster = roster
        self.spec = spec.started()
        self.stage = stage
        self.columns = columns

    @cached_property
    def conformed(self) -> DataFrame:
        return parse.conform_raw_columns(self.raw, self.spec)

    @cached_property
    def parsed(self) -> DataFrame:
        parsed = parse.parse_typed_values(self.conformed, self.spec)
        return parsed if self.days is None else parsed.join(self.days, [self.spec.entity, "measurement_date"], "left_semi")

    @cached_property
    def fleet_size(self):
        return rules.roster_size(self.roster, self.spec.entity)

    @cached_property
    def validated(self) -> DataFrame:
        typed = [c for c in self.parsed.columns if c not in self.conformed.columns]
        parsed = parse.parse_once(self.parsed, typed)
        # The rescued payload only feeds its rule; no output keeps it.
        return rules.with_validation_errors(parsed, self.spec, self.fleet_size).drop("_rescued_data")

    @cached_property
    def candidates(self) -> DataFrame:
        return rules.split_valid_rejected(self.validated)[0]

    @cached_property
    def rule_rejects(self) -> DataFrame:
        return rules.split_valid_rejected(self.validated)[1]

    @cached_property
    def _ranked(self) -> DataFrame:
        return dedupe.rank_copies(self.candidates, self.spec).drop(dedupe.APART)

    @cached_property
    def winners(self) -> DataFrame:
        return self._ranked.where(F.col(dedupe.COPY) == 1).drop(dedupe.COPY, ERRORS)

    @cached_property
    def superseded(self) -> DataFrame:
        copies = self._ranked.where(F.col(dedupe.COPY) > 1).drop(dedupe.COPY)
        return copies.withColumn(ERRORS, F.array(F.lit(self.spec.duplicate_code)))

    @cached_property
    def resolved(self) -> DataFrame:
        """Every raw row once, with its final codes: none for a measurement.

        Raw texts and parsed values before imputation are only kept for rejects.
        """
        spec = self.spec
        # Rule rejects have no copies to compete with, and some have no time or id to be dealt by.
        broken = F.size(ERRORS) > 0
        own = F.when(broken, F.xxhash64(*dedupe.ordering_fields(spec)))
        # The shuffle carries texts alone: numbers that passed the rules are read from them again by a plain cast.
        texts = self.validated.drop("expected_source_group_id", *(m.original for m in spec.measures))
        ranked = dedupe.rank_copies(texts, spec, own).withColumns(
            {m.original: F.when(~F.array_contains(ERRORS, m.invalid_code), F.col(m.raw).try_cast("double")) for m in spec.measures}
        )
        ranked = ranked.withColumn("expected_source_group_id", expected_group(spec.entity, spec.entities_per_file))
        latest = F.col(dedupe.COPY) == 1
        # Complete readings are measurements for certain, so their texts can go before days are gathered.
        complete = ~broken & latest & reduce(and_, (F.col(m.original).isNotNull() for m in spec.measures))
        ranked = ranked.withColumns({f"raw_{f}": F.when(~complete, F.col(f"raw_{f}")) for f in spec.raw_fields})
        # Days are whole and in order since the copies were numbered, so this needs no further sort.
        filled = impute.impute_and_flag(ranked, spec, dedupe.APART, donors=latest)
        kept = ~broken & latest
        codes = (
            F.when(broken, F.col(ERRORS))
            .when(F.col(dedupe.COPY) > 1, F.array(F.lit(spec.duplicate_code)))
            .otherwise(impute.missing_codes(spec))
        )
        values = {m.name: F.when(kept, F.col(m.name)).otherwise(F.col(m.original)) for m in spec.measures}
        coded = filled.withColumns({ERRORS: codes, **values}).drop(dedupe.APART, dedupe.COPY)
        only_rejects = [*(f"raw_{f}" for f in spec.raw_fields), *(m.original for m in spec.measures)]
        resolved = coded.withColumns({c: F.when(F.size(ERRORS) > 0, F.col(c)) for c in only_rejects})
        if self.columns is not None:
            resolved = resolved.select(*(c for c in resolved.columns if c == ERRORS or c in self.columns))
        return resolved if self.stage is None else materialize(resolved, f"{self.stage}/resolved")

    @cached_property
    def day_fill_values(self) -> DataFrame:
        return impute.day_fill_values(self.winners, self.spec)

    @cached_property
    def imputed(self) -> DataFrame:
        return impute.impute_and_flag(self.winners, self.spec)

    @cached_property
    def unimputable(self) -> DataFrame:
        return impute.split_unimputable(self.imputed, self.spec)[1]

    @cached_property
    def measurements(self) -> DataFrame:
        run_id = F.lit(self.spec.run_id).alias("pipeline_run_id")
        rows = self.resolved.where(F.size(ERRORS) == 0)
        return rows.select(*(c for c in measurement_columns(self.spec)[:-1] if c in rows.columns), run_id)

    def as_rejects(self, df: DataFrame, filled: bool = False) -> DataFrame:
        """The rejects table's rows for readings that were turned down; ``filled`` if fill values were tried."""
        spec = self.spec
        measures = [
            F.col(c).alias(m.name) for m in spec.measures if (c := m.name if filled else m.original) in df.columns
        ]
        cols = reject_columns(spec)
        head = cols[: cols.index(spec.measures[0].name)]
        tail = [ERRORS, "ingestion_timestamp", "source_file_modified_at"]
        return df.select(
            *(c for c in head if c in df.columns),
            *measures,
            *(c for c in tail if c in df.columns),
            F.lit(spec.as_of).cast("timestamp").alias("rejected_at"),
            F.lit(spec.run_id).alias("pipeline_run_id"),
        )

    @cached_property
    def rejects(self) -> DataFrame:
        """Rows that broke a rule, superseded copies, and readings that still miss a measure."""
        return self.as_rejects(self.resolved.where(F.size(ERRORS) > 0), filled=True)

    @cached_property
    def gaps(self) -> DataFrame:
        return gaps.measurement_gaps(self.measurements, self.roster, self.spec)

    def outputs(self) -> SilverOutputs:
        return SilverOutputs(self.measurements, self.rejects, self.gaps)

    def staged_outputs(self) -> StagedOutputs:
        """The three outputs, read from the stage folder. Requires ``stage``."""
        if self.stage is None:
            raise ValueError("staged_outputs needs a stage folder")
        return StagedOutputs(self, self.stage)


class StagedOutputs:
    """Silver outputs read from the stage folder, so what is built on them starts from short plans.

    Gaps are only built if they are used.
    """

    def __init__(self, build: SilverBuild, stage: str):
        self._build, self._stage = build, stage

    @property
    def measurements(self) -> DataFrame:
        return self._build.measurements

    @property
    def rejects(self) -> DataFrame:
        return self._build.rejects

    @cached_property
    def gaps(self) -> DataFrame:
        found = gaps.measurement_gaps(self.measurements, self._build.roster, self._build.spec)
        return materialize(found, f"{self._stage}/gaps")


def build_silver(raw: DataFrame, roster: DataFrame, spec: FeedSpec) -> SilverOutputs:
    """Lazy silver outputs from the whole raw history."""
    return SilverBuild(raw, roster, spec).outputs()


def tagged_union(outputs: SilverOutputs, spec: FeedSpec) -> DataFrame:
    """The three outputs in one frame, tagged by ``output_table``."""
    m = outputs.measurements.select(
        F.lit("measurements").alias("output_table"),
        spec.time,
        spec.entity,
        F.col("power_output"),
        F.lit(None).cast("string").alias("codes"),
        "source_file",
    )
    r = outputs.rejects.select(
        F.lit("rejects").alias("output_table"),
        spec.time,
        spec.entity,
        F.col("power_output"),
        F.array_join(ERRORS, ",").alias("codes"),
        "source_file",
    )
    g = outputs.gaps.select(
        F.lit("gaps").alias("output_table"),
        spec.time,
        spec.entity,
        F.lit(None).cast("double").alias("power_output"),
        F.col("missing_reason").alias("codes"),
        F.lit(None).cast("string").alias("source_file"),
    )
    return m.unionByName(r).unionByName(g)
