"""Intermediate results on the file system that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustlake.session import materialize, scratch_path


def staged(frame: DataFrame) -> DataFrame:
    """The frame's rows, computed once and written under the session's checkpoint folder."""
    return materialize(frame, scratch_path(frame.sparkSession, "corpus"))
