"""Clean, validate and summarise hourly sensor telemetry on Spark.

The turbine preset lives in :mod:`gustlake.spec`; the builds in
:mod:`gustlake.plans.silver`, :mod:`gustlake.plans.gold` and
:mod:`gustlake.plans.pipeline`.
"""
