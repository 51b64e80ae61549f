"""Declarative description of a telemetry feed and the turbine preset.

Every operator in the package reads column names, valid ranges, fill methods
and codes from a :class:`FeedSpec`, so the same code cleans any hourly sensor
feed whose readings arrive as text. :data:`TURBINES` is the preset for the
wind fleet: five turbines share one landing file, readings are hourly and the
physical limits below are inclusive on both ends.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import datetime, timezone

MEDIAN = "median"
CIRCULAR_MEAN = "circular_mean"


@dataclass(frozen=True)
class MeasureSpec:
    """One measured quantity: its column name, inclusive range and fill method."""

    name: str
    low: float
    high: float
    fill: str = MEDIAN

    @property
    def raw(self) -> str:
        return f"raw_{self.name}"

    @property
    def original(self) -> str:
        return f"{self.name}_original"

    @property
    def imputed_flag(self) -> str:
        return f"{self.name}_was_imputed"

    @property
    def invalid_code(self) -> str:
        return f"invalid_{self.name}"

    @property
    def range_code(self) -> str:
        return f"{self.name}_out_of_range"

    @property
    def missing_code(self) -> str:
        return f"missing_{self.name}"


@dataclass(frozen=True)
class FeedSpec:
    """Shape of a feed: entity, time and measure columns plus cleaning parameters."""

    entity: str
    time: str
    measures: tuple[MeasureSpec, ...]
    entities_per_file: int
    cadence_hours: int = 1
    file_pattern: str = r"data_group_(\d+)\.csv\z"
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss"
    run_id: str | None = None
    as_of: datetime | None = None
    window_hours: int = 24
    sigma: float = 2.0
    duplicate_code: str = "duplicate_turbine_hour"
    gap_reason: str = "no_measurement_for_expected_turbine_hour"

    @property
    def raw_fields(self) -> tuple[str, ...]:
        """The text fields of one landing line, in header order."""
        return (self.time, self.entity, *(m.name for m in self.measures))

    def measure(self, name: str) -> MeasureSpec:
        for m in self.measures:
            if m.name == name:
                return m
        raise KeyError(name)

    def started(self) -> FeedSpec:
        """This spec for one run: with a new run id and the current time, unless they are set."""
        return replace(self, run_id=self.run_id or f"run-{uuid.uuid4()}", as_of=self.as_of or datetime.now(timezone.utc))

    def with_options(self, **changes) -> FeedSpec:
        return replace(self, **changes)


# Physical limits of the wind fleet, both ends valid: speed 0-60 m/s,
# direction 0-359 degrees, power 0-10 MW.
TURBINES = FeedSpec(
    entity="turbine_id",
    time="timestamp",
    measures=(
        MeasureSpec("wind_speed", 0.0, 60.0, MEDIAN),
        MeasureSpec("wind_direction", 0.0, 359.0, CIRCULAR_MEAN),
        MeasureSpec("power_output", 0.0, 10.0, MEDIAN),
    ),
    entities_per_file=5,
)

# Validation codes in the order they appear in a row's error list.
RULE_CODES = (
    "invalid_timestamp",
    "timestamp_not_on_hour",
    "invalid_turbine_id",
    "invalid_source_file",
    "turbine_file_mismatch",
    "invalid_wind_speed",
    "wind_speed_out_of_range",
    "invalid_wind_direction",
    "wind_direction_out_of_range",
    "invalid_power_output",
    "power_output_out_of_range",
    "rescued_data_present",
)
