"""Validation rules: each maps a parsed row to its reason code or NULL.

Rules never short-circuit; a row collects every code that fires, in the fixed
order of :data:`gustlake.spec.RULE_CODES`. The error list is built once per
row as one ``array_compact(array(...))`` expression, so splitting rows into
candidates and rejects is a pair of filters on the same projection.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustlake.functions.text import has_text
from gustlake.spec import FeedSpec, MeasureSpec

ERRORS = "validation_errors"


def _outside(value: Column, m: MeasureSpec) -> Column:
    # NaN sorts above every number in Spark, so NaN and Infinity both fire.
    # Each rule names each parsed value once: a filter on the codes is pushed
    # below the parsing projection, and every reference becomes another parse.
    return F.coalesce(~value.between(F.lit(m.low), F.lit(m.high)), F.lit(False))


def invalid_timestamp(spec: FeedSpec) -> Column:
    return F.col(spec.time).isNull()


def timestamp_not_on_hour(spec: FeedSpec) -> Column:
    # A parsed time is strict text, so minutes and seconds sit at fixed offsets.
    raw = F.col(f"raw_{spec.time}")
    minutes_seconds = F.substring(raw, 15, 5)
    return F.col(spec.time).isNotNull() & (minutes_seconds != F.lit("00:00"))


def invalid_entity_id(spec: FeedSpec, fleet_size: Column) -> Column:
    """NULL id, below 1, or beyond the roster, whose ids run contiguously from 1."""
    return ~F.coalesce(F.col(spec.entity).between(F.lit(1), fleet_size), F.lit(False))


def invalid_source_file(spec: FeedSpec) -> Column:
    return F.col("source_group_id").isNull()


def entity_file_mismatch(spec: FeedSpec) -> Column:
    """Both groups known and different; a NULL on either side never fires."""
    differs = F.col("source_group_id").cast("bigint") != F.col("expected_source_group_id")
    return F.coalesce(differs, F.lit(False))


def invalid_measure(m: MeasureSpec) -> Column:
    """Text is present (not blank) but does not read as a number."""
    return has_text(F.col(m.raw)) & F.col(m.original).isNull()


def measure_out_of_range(m: MeasureSpec) -> Column:
    return _outside(F.col(m.original), m)


def rescued_data_present(spec: FeedSpec) -> Column:
    return has_text(F.col("_rescued_data"))


def rule_table(spec: FeedSpec, fleet_size: Column) -> list[tuple[str, Column]]:
    """``(code, condition)`` for every rule, in error-list order."""
    rules: list[tuple[str, Column]] = [
        ("invalid_timestamp", invalid_timestamp(spec)),
        ("timestamp_not_on_hour", timestamp_not_on_hour(spec)),
        (f"invalid_{spec.entity}", invalid_entity_id(spec, fleet_size)),
        ("invalid_source_file", invalid_source_file(spec)),
        (f"{spec.entity.removesuffix('_id')}_file_mismatch", entity_file_mismatch(spec)),
    ]
    for m in spec.measures:
        rules.append((m.invalid_code, invalid_measure(m)))
        rules.append((m.range_code, measure_out_of_range(m)))
    rules.append(("rescued_data_present", rescued_data_present(spec)))
    return rules


def rule_condition(spec: FeedSpec, fleet_size: Column, code: str) -> Column:
    """When the rule with this code fires."""
    for name, cond in rule_table(spec, fleet_size):
        if name == code:
            return cond
    raise KeyError(code)


def code_list(rules: list[tuple[str, Column]]) -> Column:
    """Ordered list of the codes whose condition holds; empty, never NULL.

    Built with ``concat`` of one- or zero-element arrays, which Spark compiles
    into the generated code of the surrounding stage, and only for rows with a code.
    """
    none = F.array().cast("array<string>")
    fired = [(code, F.coalesce(cond, F.lit(False))) for code, cond in rules]
    parts = [F.when(cond, F.array(F.lit(code))).otherwise(none) for code, cond in fired]
    return F.when(reduce(or_, (cond for _, cond in fired)), F.concat(*parts)).otherwise(none)


def with_validation_errors(parsed: DataFrame, spec: FeedSpec, fleet_size: Column) -> DataFrame:
    """Attach the ordered, never-NULL list of codes that fire for each row."""
    return parsed.withColumn(ERRORS, code_list(rule_table(spec, fleet_size)))


def split_valid_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidates (no code fired) and rule rejects (at least one code)."""
    empty = F.size(ERRORS) == 0
    return validated.filter(empty), validated.filter(~empty)


def roster_size(roster: DataFrame, entity: str) -> Column:
    """The largest roster id as a scalar subquery, evaluated once per query."""
    return roster.agg(F.max(F.col(entity).cast("bigint"))).scalar()

