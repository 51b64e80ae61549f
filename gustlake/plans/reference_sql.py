"""DuckDB statements that state what the pipeline's queries return.

They are an independent, single-machine description of the same rules,
used by the test suite to check the Spark jobs on small tables. Each
statement reads the tables ``turbine_raw``, ``turbine_roster`` and
``landing_lines`` registered as views, and returns timestamps as naive UTC.
"""

from __future__ import annotations

from gustlake.spec import RULE_CODES

# The cleaned and summary layers, one common table expression per step.
PIPELINE_STEPS = r"""
WITH conformed AS (
  SELECT timestamp AS raw_timestamp, turbine_id AS raw_turbine_id, wind_speed AS raw_wind_speed,
         wind_direction AS raw_wind_direction, power_output AS raw_power_output,
         source_file, _rescued_data,
         coalesce(timezone('UTC', ingestion_timestamp), TIMESTAMP '2026-03-01 00:00:00') AS ingestion_timestamp,
         timezone('UTC', source_file_modified_at) AS source_file_modified_at,
         timestamp AS in_timestamp, turbine_id AS in_turbine_id, wind_speed AS in_wind_speed,
         wind_direction AS in_wind_direction, power_output AS in_power_output,
         timezone('UTC', ingestion_timestamp) AS in_ingestion_timestamp, pipeline_run_id AS in_pipeline_run_id
  FROM turbine_raw
),
parsed AS (
  SELECT *,
    CAST(ts AS DATE) AS measurement_date,
    CAST(floor((CAST(turbine_id AS BIGINT) - 1) / 5) + 1 AS BIGINT) AS expected_source_group_id
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(raw_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                AND substr(raw_timestamp, 18, 2) < '60'
           THEN try_strptime(raw_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts,
      CASE WHEN regexp_full_match(raw_turbine_id, '\s*[+-]?\d+(\.\d+)?\s*')
           THEN TRY_CAST(regexp_extract(raw_turbine_id, '[+-]?\d+') AS INTEGER) END AS turbine_id,
      TRY_CAST(regexp_extract(source_file, 'data_group_(\d+)\.csv$', 1) AS INTEGER) AS source_group_id,
      CASE WHEN regexp_full_match(raw_wind_speed, '\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*')
           THEN TRY_CAST(regexp_replace(raw_wind_speed, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind_speed_original,
      CASE WHEN regexp_full_match(raw_wind_direction, '\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*')
           THEN TRY_CAST(regexp_replace(raw_wind_direction, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind_direction_original,
      CASE WHEN regexp_full_match(raw_power_output, '\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*')
           THEN TRY_CAST(regexp_replace(raw_power_output, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS power_output_original
    FROM conformed
  )
),
validated AS (
  SELECT *, list_filter([
      CASE WHEN ts IS NULL THEN 'invalid_timestamp' END,
      CASE WHEN ts IS NOT NULL AND (minute(ts) <> 0 OR second(ts) <> 0) THEN 'timestamp_not_on_hour' END,
      CASE WHEN turbine_id IS NULL OR turbine_id NOT IN (SELECT turbine_id FROM turbine_roster) THEN 'invalid_turbine_id' END,
      CASE WHEN source_group_id IS NULL THEN 'invalid_source_file' END,
      CASE WHEN source_group_id IS NOT NULL AND expected_source_group_id IS NOT NULL
                AND source_group_id <> expected_source_group_id THEN 'turbine_file_mismatch' END,
      CASE WHEN raw_wind_speed IS NOT NULL AND length(trim(raw_wind_speed)) > 0 AND wind_speed_original IS NULL THEN 'invalid_wind_speed' END,
      CASE WHEN wind_speed_original IS NOT NULL AND (isnan(wind_speed_original) OR wind_speed_original < 0 OR wind_speed_original > 60) THEN 'wind_speed_out_of_range' END,
      CASE WHEN raw_wind_direction IS NOT NULL AND length(trim(raw_wind_direction)) > 0 AND wind_direction_original IS NULL THEN 'invalid_wind_direction' END,
      CASE WHEN wind_direction_original IS NOT NULL AND (isnan(wind_direction_original) OR wind_direction_original < 0 OR wind_direction_original > 359) THEN 'wind_direction_out_of_range' END,
      CASE WHEN raw_power_output IS NOT NULL AND length(trim(raw_power_output)) > 0 AND power_output_original IS NULL THEN 'invalid_power_output' END,
      CASE WHEN power_output_original IS NOT NULL AND (isnan(power_output_original) OR power_output_original < 0 OR power_output_original > 10) THEN 'power_output_out_of_range' END,
      CASE WHEN _rescued_data IS NOT NULL AND length(trim(_rescued_data)) > 0 THEN 'rescued_data_present' END
    ], lambda x: x IS NOT NULL) AS validation_errors
  FROM parsed
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY ts, turbine_id ORDER BY
      ingestion_timestamp DESC NULLS LAST, source_file_modified_at DESC NULLS LAST, source_file DESC NULLS LAST,
      raw_timestamp DESC NULLS LAST, raw_turbine_id DESC NULLS LAST, raw_wind_speed DESC NULLS LAST,
      raw_wind_direction DESC NULLS LAST, raw_power_output DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY ts, turbine_id) AS duplicate_count
  FROM validated WHERE len(validation_errors) = 0
),
winners AS (SELECT * FROM ranked WHERE rn = 1),
day_fill AS (
  SELECT turbine_id, measurement_date,
    quantile_disc(wind_speed_original, 0.5) AS median_wind_speed,
    quantile_disc(power_output_original, 0.5) AS median_power_output,
    CASE WHEN count(wind_direction_original) > 0 THEN
      ((degrees(atan2(avg(sin(radians(wind_direction_original))), avg(cos(radians(wind_direction_original))))) % 360) + 360) % 360
    END AS mean_wind_direction
  FROM winners GROUP BY turbine_id, measurement_date
),
imputed AS (
  SELECT w.*,
    coalesce(w.wind_speed_original, f.median_wind_speed) AS wind_speed,
    coalesce(w.wind_direction_original, f.mean_wind_direction) AS wind_direction,
    coalesce(w.power_output_original, f.median_power_output) AS power_output,
    w.wind_speed_original IS NULL AND f.median_wind_speed IS NOT NULL AS wind_speed_was_imputed,
    w.wind_direction_original IS NULL AND f.mean_wind_direction IS NOT NULL AS wind_direction_was_imputed,
    w.power_output_original IS NULL AND f.median_power_output IS NOT NULL AS power_output_was_imputed
  FROM winners w JOIN day_fill f USING (turbine_id, measurement_date)
),
checked AS (
  SELECT *, list_filter([
      CASE WHEN wind_speed IS NULL THEN 'missing_wind_speed' END,
      CASE WHEN wind_direction IS NULL THEN 'missing_wind_direction' END,
      CASE WHEN power_output IS NULL THEN 'missing_power_output' END], lambda x: x IS NOT NULL) AS missing_codes
  FROM imputed
),
measurements AS (
  SELECT ts AS timestamp, measurement_date, turbine_id, source_file, source_group_id, expected_source_group_id,
    wind_speed, wind_direction, power_output, wind_speed_was_imputed, wind_direction_was_imputed,
    power_output_was_imputed, duplicate_count, ingestion_timestamp, source_file_modified_at,
    'run-0001' AS pipeline_run_id
  FROM checked WHERE len(missing_codes) = 0
),
rejects AS (
  SELECT raw_timestamp, raw_turbine_id, raw_wind_speed, raw_wind_direction, raw_power_output,
    ts AS timestamp, measurement_date, turbine_id, source_file, source_group_id, expected_source_group_id,
    wind_speed_original, wind_direction_original, power_output_original,
    wind_speed_original AS wind_speed, wind_direction_original AS wind_direction, power_output_original AS power_output,
    validation_errors, ingestion_timestamp, source_file_modified_at,
    TIMESTAMP '2026-03-01 00:00:00' AS rejected_at, 'run-0001' AS pipeline_run_id
  FROM validated WHERE len(validation_errors) > 0
  UNION ALL
  SELECT raw_timestamp, raw_turbine_id, raw_wind_speed, raw_wind_direction, raw_power_output,
    ts, measurement_date, turbine_id, source_file, source_group_id, expected_source_group_id,
    wind_speed_original, wind_direction_original, power_output_original,
    wind_speed_original, wind_direction_original, power_output_original,
    ['duplicate_turbine_hour'], ingestion_timestamp, source_file_modified_at,
    TIMESTAMP '2026-03-01 00:00:00', 'run-0001'
  FROM ranked WHERE rn > 1
  UNION ALL
  SELECT raw_timestamp, raw_turbine_id, raw_wind_speed, raw_wind_direction, raw_power_output,
    ts, measurement_date, turbine_id, source_file, source_group_id, expected_source_group_id,
    wind_speed_original, wind_direction_original, power_output_original,
    wind_speed, wind_direction, power_output,
    missing_codes, ingestion_timestamp, source_file_modified_at,
    TIMESTAMP '2026-03-01 00:00:00', 'run-0001'
  FROM checked WHERE len(missing_codes) > 0
),
hours AS (
  SELECT unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR)) AS timestamp
  FROM measurements HAVING count(*) > 0
),
grid AS (
  SELECT h.timestamp, CAST(r.turbine_id AS INTEGER) AS turbine_id FROM hours h CROSS JOIN turbine_roster r
),
gaps AS (
  SELECT g.timestamp, CAST(g.timestamp AS DATE) AS measurement_date, g.turbine_id,
    'no_measurement_for_expected_turbine_hour' AS missing_reason,
    TIMESTAMP '2026-03-01 00:00:00' AS gap_detected_at
  FROM grid g ANTI JOIN measurements m USING (timestamp, turbine_id)
),
tagged AS (
  SELECT time_bucket(INTERVAL '{hours} hours', timestamp, TIMESTAMP '1970-01-01') AS window_start, turbine_id,
         'measured' AS kind, power_output AS power FROM measurements
  UNION ALL
  SELECT time_bucket(INTERVAL '{hours} hours', timestamp, TIMESTAMP '1970-01-01'), turbine_id,
         CASE WHEN list_contains(validation_errors, 'duplicate_turbine_hour') THEN 'superseded' ELSE 'rejected' END, NULL
  FROM rejects WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL
  UNION ALL
  SELECT time_bucket(INTERVAL '{hours} hours', timestamp, TIMESTAMP '1970-01-01'), turbine_id, 'gap', NULL FROM gaps
),
aligned AS (
  SELECT window_start, window_start + INTERVAL '{hours} hours' AS window_end, turbine_id,
    CAST(count(*) FILTER (WHERE kind = 'measured') AS INTEGER) AS observed_count,
    CAST(count(*) FILTER (WHERE kind = 'rejected') AS INTEGER) AS rejected_count,
    CAST(count(*) FILTER (WHERE kind = 'superseded') AS INTEGER) AS superseded_count,
    CAST(count(*) FILTER (WHERE kind = 'gap') AS INTEGER) AS gap_count,
    min(power) AS min_power_output_mw, max(power) AS max_power_output_mw,
    avg(power) AS avg_power_output_mw, stddev_samp(power) AS stddev_power_output_mw
  FROM tagged GROUP BY window_start, turbine_id
),
summary AS (
  SELECT window_start, window_end, turbine_id, CAST({hours} AS INTEGER) AS expected_count,
    observed_count, rejected_count, superseded_count, gap_count,
    round(observed_count / {hours} * 100, 2) AS completeness_pct,
    min_power_output_mw, max_power_output_mw, avg_power_output_mw, stddev_power_output_mw,
    TIMESTAMP '2026-03-01 00:00:00' AS created_at
  FROM aligned
),
farm AS (
  SELECT window_start, window_end, avg(avg_power_output_mw) AS farm_mean_power_output_mw,
    stddev_samp(avg_power_output_mw) AS farm_stddev_power_output_mw
  FROM summary GROUP BY window_start, window_end
),
scored AS (
  SELECT s.*, f.farm_mean_power_output_mw, f.farm_stddev_power_output_mw,
    f.farm_mean_power_output_mw - {sigma} * f.farm_stddev_power_output_mw AS lower_threshold_mw,
    f.farm_mean_power_output_mw + {sigma} * f.farm_stddev_power_output_mw AS upper_threshold_mw,
    s.avg_power_output_mw IS NOT NULL AND coalesce(f.farm_stddev_power_output_mw > 0, false) AS evaluable
  FROM summary s JOIN farm f USING (window_start, window_end)
),
anomalies AS (
  SELECT window_start, window_end, turbine_id, avg_power_output_mw, farm_mean_power_output_mw,
    farm_stddev_power_output_mw, lower_threshold_mw, upper_threshold_mw,
    CASE WHEN evaluable THEN (avg_power_output_mw - farm_mean_power_output_mw) / farm_stddev_power_output_mw END AS z_score,
    coalesce(evaluable AND (avg_power_output_mw < lower_threshold_mw OR avg_power_output_mw > upper_threshold_mw), false) AS is_anomaly,
    CASE WHEN avg_power_output_mw IS NULL THEN 'missing_measurements'
         WHEN evaluable THEN 'evaluated' ELSE 'insufficient_variance' END AS evaluation_status,
    created_at
  FROM scored
)
"""

RAW_COLUMNS = (
    "in_timestamp AS timestamp, in_turbine_id AS turbine_id, in_wind_speed AS wind_speed, "
    "in_wind_direction AS wind_direction, in_power_output AS power_output, _rescued_data, source_file, "
    "source_file_modified_at, in_ingestion_timestamp AS ingestion_timestamp, in_pipeline_run_id AS pipeline_run_id"
)


# Final selects over the steps above, one per query.
FINAL_SELECTS = {
    "conform_raw_columns": "SELECT raw_timestamp, raw_turbine_id, raw_wind_speed, raw_wind_direction, raw_power_output, "
    "source_file, _rescued_data, ingestion_timestamp, source_file_modified_at FROM conformed",
    "parse_typed_values": "SELECT raw_timestamp, raw_turbine_id, raw_wind_speed, raw_wind_direction, raw_power_output, "
    "ts AS timestamp, measurement_date, turbine_id, wind_speed_original, wind_direction_original, power_output_original FROM parsed",
    "source_group_from_file": "SELECT DISTINCT source_file, source_group_id FROM parsed",
    "expected_source_group": "SELECT DISTINCT turbine_id, expected_source_group_id FROM parsed WHERE turbine_id IS NOT NULL",
    "collect_validation_errors": f"SELECT {RAW_COLUMNS}, validation_errors FROM validated",
    "split_valid_rejected": f"SELECT {RAW_COLUMNS}, CASE WHEN len(validation_errors) = 0 THEN 'candidate' ELSE 'rejected' END AS route FROM validated",
    "dedupe_latest": "SELECT ts AS timestamp, turbine_id, raw_timestamp, raw_turbine_id, raw_wind_speed, raw_wind_direction, "
    "raw_power_output, source_file, ingestion_timestamp, source_file_modified_at FROM winners",
    "duplicate_count": "SELECT ts AS timestamp, turbine_id, duplicate_count FROM winners",
    "superseded_rejects": "SELECT ts AS timestamp, turbine_id, raw_timestamp, raw_turbine_id, raw_wind_speed, raw_wind_direction, "
    "raw_power_output, source_file, ingestion_timestamp, wind_speed_original, wind_direction_original, power_output_original, "
    "['duplicate_turbine_hour'] AS validation_errors FROM ranked WHERE rn > 1",
    "turbine_day_median": "SELECT turbine_id, measurement_date, median_wind_speed, median_power_output FROM day_fill",
    "circular_mean_direction": "SELECT turbine_id, measurement_date, mean_wind_direction FROM day_fill",
    "impute_and_flag": "SELECT ts AS timestamp, turbine_id, wind_speed, wind_direction, power_output, wind_speed_was_imputed, "
    "wind_direction_was_imputed, power_output_was_imputed FROM imputed",
    "reject_unimputable": "SELECT ts AS timestamp, turbine_id, wind_speed, wind_direction, power_output, "
    "missing_codes AS validation_errors FROM checked WHERE len(missing_codes) > 0",
    "clean_measurements": "SELECT * FROM measurements",
    "reject_ledger": "SELECT * FROM rejects",
    "hour_spine": "SELECT timestamp FROM hours",
    "expected_grid": "SELECT timestamp, turbine_id FROM grid",
    "measurement_gaps": "SELECT * FROM gaps",
    "silver_build": "SELECT 'measurements' AS output_table, timestamp, turbine_id, power_output, NULL AS codes, source_file FROM measurements "
    "UNION ALL SELECT 'rejects', timestamp, turbine_id, power_output, array_to_string(validation_errors, ','), source_file FROM rejects "
    "UNION ALL SELECT 'gaps', timestamp, turbine_id, NULL, missing_reason, NULL FROM gaps",
    "window_power_stats": "SELECT window_start, window_end, turbine_id, observed_count, min_power_output_mw, max_power_output_mw, "
    "avg_power_output_mw, stddev_power_output_mw FROM aligned WHERE observed_count > 0",
    "window_reject_counts": "SELECT window_start, window_end, turbine_id, rejected_count, superseded_count FROM aligned "
    "WHERE rejected_count + superseded_count > 0",
    "window_gap_counts": "SELECT window_start, window_end, turbine_id, gap_count FROM aligned WHERE gap_count > 0",
    "window_key_alignment": "SELECT window_start, window_end, turbine_id, observed_count, rejected_count, superseded_count, gap_count, "
    "min_power_output_mw, max_power_output_mw, avg_power_output_mw, stddev_power_output_mw FROM aligned",
    "power_summary": "SELECT * FROM summary",
    "farm_window_stats": "SELECT * FROM farm",
    "sigma_thresholds": "SELECT window_start, window_end, farm_mean_power_output_mw - {sigma} * farm_stddev_power_output_mw AS lower_threshold_mw, "
    "farm_mean_power_output_mw + {sigma} * farm_stddev_power_output_mw AS upper_threshold_mw FROM farm",
    "z_score": "SELECT window_start, window_end, turbine_id, z_score FROM anomalies",
    "anomaly_flag": "SELECT window_start, window_end, turbine_id, is_anomaly FROM anomalies",
    "power_anomalies": "SELECT * FROM anomalies",
    "strayed_turbines_daily": "SELECT window_start, turbine_id, avg_power_output_mw, farm_mean_power_output_mw, z_score "
    "FROM anomalies WHERE is_anomaly",
    "evaluation_status_counts": "SELECT evaluation_status, count(*) AS status_rows, count(*) FILTER (WHERE is_anomaly) AS anomaly_rows "
    "FROM anomalies GROUP BY evaluation_status",
    "imputation_counts": "SELECT 'wind_speed' AS measure, count(*) FILTER (WHERE wind_speed_was_imputed) AS imputed_rows FROM measurements "
    "UNION ALL SELECT 'wind_direction', count(*) FILTER (WHERE wind_direction_was_imputed) FROM measurements "
    "UNION ALL SELECT 'power_output', count(*) FILTER (WHERE power_output_was_imputed) FROM measurements",
    "reject_reason_counts": "SELECT code AS validation_code, count(*) AS reject_rows FROM (SELECT unnest(validation_errors) AS code FROM rejects) "
    "GROUP BY code",
    "bronze_row_accounting": "SELECT source_file, count(*) FILTER (WHERE k = 0) AS raw_rows, count(*) FILTER (WHERE k = 1) AS measurement_rows, "
    "count(*) FILTER (WHERE k = 2) AS reject_rows FROM (SELECT source_file, 0 AS k FROM turbine_raw UNION ALL "
    "SELECT source_file, 1 FROM measurements UNION ALL SELECT source_file, 2 FROM rejects) GROUP BY source_file",
    "fleet_daily_availability": "SELECT window_start, window_end, "
    "CAST(count(*) FILTER (WHERE observed_count > 0) AS BIGINT) AS reporting_turbines, "
    "CAST(sum(observed_count) AS BIGINT) AS measured_hours, CAST(sum(gap_count) AS BIGINT) AS missing_hours, "
    "CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS strayed_turbines, "
    "CASE WHEN sum(observed_count) + sum(gap_count) > 0 THEN "
    "round(sum(observed_count) / (sum(observed_count) + sum(gap_count)) * 100, 2) END AS availability_pct "
    "FROM summary JOIN anomalies USING (window_start, window_end, turbine_id) "
    "WHERE turbine_id IN (SELECT turbine_id FROM turbine_roster) GROUP BY window_start, window_end",
    "gold_build": "SELECT s.*, a.farm_mean_power_output_mw, a.farm_stddev_power_output_mw, a.lower_threshold_mw, a.upper_threshold_mw, "
    "a.z_score, a.is_anomaly, a.evaluation_status FROM summary s JOIN anomalies a USING (window_start, turbine_id)",
}

FINAL_SELECTS |= {
    "turbine_week_rollup": FINAL_SELECTS["power_summary"],
    "gateway_resend_profile": "SELECT turbine_id, source_file, count(*) AS readings, CAST(sum(c) AS BIGINT) AS copies, "
    "count(*) FILTER (WHERE c > 1) AS resent_readings, max(c) AS max_copies, sum(delay) / sum(timed) AS avg_delay_hours, "
    "max(longest) AS max_delay_hours, max(resend) AS max_resend_hours FROM (SELECT turbine_id, source_file, ts, count(*) AS c, "
    "count(h) AS timed, sum(h) AS delay, max(h) AS longest, max(h) - min(h) AS resend FROM "
    "(SELECT *, epoch(in_ingestion_timestamp - ts) / 3600 AS h FROM parsed WHERE ts IS NOT NULL AND turbine_id IS NOT NULL) "
    "GROUP BY ALL) GROUP BY turbine_id, source_file",
    "outage_report": "SELECT turbine_id, outage_start, outage_end, missing_hours, outage_end > (SELECT max(timestamp) FROM hours) AS is_ongoing, "
    "(SELECT count(*) FROM rejects r WHERE r.turbine_id = o.turbine_id AND r.timestamp >= outage_start AND r.timestamp < outage_end) "
    "AS rejected_rows, lost_energy_mwh FROM (SELECT turbine_id, min(timestamp) AS outage_start, "
    "max(timestamp) + INTERVAL 1 HOUR AS outage_end, count(*) AS missing_hours, coalesce(sum(mean), 0) AS lost_energy_mwh FROM "
    "(SELECT g.turbine_id, g.timestamp, f.mean, g.timestamp - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY g.turbine_id ORDER BY g.timestamp) AS island "
    "FROM gaps g LEFT JOIN (SELECT timestamp, avg(power_output) AS mean FROM measurements GROUP BY timestamp) f USING (timestamp)) "
    "GROUP BY turbine_id, island) o",
    "sensor_drift_report": "SELECT window_start, window_start + INTERVAL 168 HOUR AS window_end, turbine_id, source_group_id, "
    "count(*) AS compared_hours, avg(own) AS avg_wind_speed, avg(peers) AS peer_avg_wind_speed, avg(own) - avg(peers) AS drift_mps "
    "FROM (SELECT time_bucket(INTERVAL 168 HOUR, a.timestamp, TIMESTAMP '1970-01-01') AS window_start, a.timestamp, a.turbine_id, "
    "a.source_group_id, any_value(a.wind_speed) AS own, avg(b.wind_speed) AS peers FROM measurements a JOIN measurements b "
    "ON a.timestamp = b.timestamp AND a.source_group_id = b.source_group_id AND a.turbine_id <> b.turbine_id "
    "WHERE NOT a.wind_speed_was_imputed AND NOT b.wind_speed_was_imputed GROUP BY ALL) GROUP BY ALL",
    "power_curve_performance": "SELECT turbine_id, measurement_date, count(*) AS measured_hours, sum(power_output) AS actual_mwh, "
    "sum(usual) AS expected_mwh, sum(power_output) / nullif(sum(usual), 0) AS performance_ratio FROM (SELECT *, "
    "quantile_disc(power_output, 0.5) OVER (PARTITION BY turbine_id, floor(wind_speed)) AS usual FROM measurements "
    "WHERE NOT wind_speed_was_imputed AND NOT power_output_was_imputed) GROUP BY turbine_id, measurement_date",
}

FINAL_SELECTS |= {
    "energy_loss_ranking": "SELECT *, lost_mwh / nullif(produced_mwh + lost_mwh, 0) AS loss_share, "
    "rank() OVER (ORDER BY round(lost_mwh, 3) DESC) AS loss_rank FROM (SELECT *, outage_mwh + shortfall_mwh AS lost_mwh FROM "
    "(SELECT CAST(turbine_id AS INTEGER) AS turbine_id, "
    "coalesce((SELECT sum(power_output) FROM measurements m WHERE m.turbine_id = r.turbine_id), 0) AS produced_mwh, "
    f"coalesce((SELECT sum(lost_energy_mwh) FROM ({FINAL_SELECTS['outage_report']}) x WHERE x.turbine_id = r.turbine_id), 0) AS outage_mwh, "
    f"coalesce((SELECT sum(expected_mwh - actual_mwh) FROM ({FINAL_SELECTS['power_curve_performance']}) p "
    "WHERE p.turbine_id = r.turbine_id AND expected_mwh > actual_mwh), 0) AS shortfall_mwh FROM turbine_roster r))",
    "live_turbine_status": "SELECT CAST(r.turbine_id AS INTEGER) AS turbine_id, turbine_name, ts AS last_timestamp, "
    "wind_speed_original AS wind_speed, wind_direction_original AS wind_direction, power_output_original AS power_output, "
    "ingestion_timestamp, date_diff('hour', ts, max(ts) OVER ()) AS silent_hours FROM turbine_roster r LEFT JOIN "
    "(SELECT * FROM winners QUALIFY ts = max(ts) OVER (PARTITION BY turbine_id)) w ON w.turbine_id = r.turbine_id",
}

for _code in RULE_CODES:
    FINAL_SELECTS[f"rule_{_code}"] = f"SELECT {RAW_COLUMNS} FROM validated WHERE list_contains(validation_errors, '{_code}')"

# Query name to (window hours, sigma) where they differ from a daily window at 2 sigma.
PARAMETERS = {"power_summary_5h": (5, 2.0), "turbine_week_rollup": (168, 2.0), "power_anomalies_sigma_3": (24, 3.0)}
FINAL_SELECTS["power_summary_5h"] = FINAL_SELECTS["power_summary"]
FINAL_SELECTS["power_anomalies_sigma_3"] = FINAL_SELECTS["power_anomalies"]

# Landing files that are new or changed since the raw table loaded them.
CHANGED_FILES_SQL = r"""
WITH listing AS (
  SELECT source_file, timezone('UTC', source_file_modified_at) AS source_file_modified_at,
         count(*) FILTER (WHERE line_no > 1 AND length(regexp_replace(line, '\r$', '')) > 0) AS data_lines
  FROM landing_lines GROUP BY ALL
),
loads AS (
  SELECT DISTINCT source_file, timezone('UTC', source_file_modified_at) AS source_file_modified_at
  FROM turbine_raw WHERE source_file_modified_at IS NOT NULL
)
SELECT l.source_file, l.source_file_modified_at,
       CASE WHEN l.source_file IN (SELECT source_file FROM turbine_raw) THEN 'changed' ELSE 'new' END AS status,
       l.data_lines
FROM listing l ANTI JOIN loads USING (source_file, source_file_modified_at)
"""


# Clean turbine-hours a full rebuild restates compared with a build of the
# loads made before 2026-02-08: added, removed, or changed beyond 1e-9 relative.
RESTATEMENTS_SQL = r"""
SELECT coalesce(a.timestamp, b.timestamp) AS timestamp, coalesce(a.turbine_id, b.turbine_id) AS turbine_id,
  CASE WHEN a.timestamp IS NULL THEN 'added' WHEN b.timestamp IS NULL THEN 'removed' ELSE 'changed' END AS change,
  a.power_output AS power_before, b.power_output AS power_after
FROM ({before}) a FULL OUTER JOIN ({after}) b USING (timestamp, turbine_id)
WHERE a.timestamp IS NULL OR b.timestamp IS NULL
   OR abs(a.wind_speed - b.wind_speed) > 1e-9 * greatest(abs(a.wind_speed), abs(b.wind_speed))
   OR abs(a.power_output - b.power_output) > 1e-9 * greatest(abs(a.power_output), abs(b.power_output))
   OR least(abs(a.wind_direction - b.wind_direction) % 360, 360 - abs(a.wind_direction - b.wind_direction) % 360)
      > 1e-9 * greatest(abs(a.wind_direction), abs(b.wind_direction))
"""
LOADED_BEFORE = "(SELECT * FROM turbine_raw WHERE ingestion_timestamp < TIMESTAMPTZ '2026-02-08 00:00:00+00')"


def _restatements() -> str:
    steps = PIPELINE_STEPS.replace("{hours}", "24").replace("{sigma}", "2.0")
    pick = " SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output FROM measurements"
    before = steps.replace("FROM turbine_raw", "FROM " + LOADED_BEFORE) + pick
    return RESTATEMENTS_SQL.replace("{before}", before).replace("{after}", steps + pick)


# Landing data lines that carry data the five fields cannot hold: a field
# count (commas outside quoted segments, plus one) unlike the header's, or a
# header naming another column.
RESCUED_LINES_SQL = r"""
WITH l AS (
  SELECT source_file, line_no, regexp_replace(line, '\r$', '') AS text FROM landing_lines
),
h AS (
  SELECT source_file, string_split(replace(text, '"', ''), ',') AS header FROM l WHERE line_no = 1
),
d AS (
  SELECT source_file, line_no, regexp_replace(text, '"[^"]*"', '', 'g') AS bare FROM l
  WHERE line_no > 1 AND length(text) > 0
)
SELECT d.source_file, d.line_no,
  coalesce(
    len(h.header) <> 1 + length(d.bare) - length(replace(d.bare, ',', ''))
    OR len(list_filter(h.header, lambda x: x NOT IN
         ('timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output'))) > 0,
    true) AS rescued
FROM d LEFT JOIN h USING (source_file)
"""


# The raw table unchanged, every row as often as it occurs.
RAW_TABLE_SQL = """
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, _rescued_data, source_file,
       timezone('UTC', source_file_modified_at) AS source_file_modified_at,
       timezone('UTC', ingestion_timestamp) AS ingestion_timestamp, pipeline_run_id
FROM turbine_raw
"""


def statement(name: str) -> str:
    """The full DuckDB statement for one query."""
    hours, sigma = PARAMETERS.get(name, (24, 2.0))
    steps = PIPELINE_STEPS.replace("{hours}", str(hours)).replace("{sigma}", repr(sigma))
    return steps + FINAL_SELECTS[name].replace("{sigma}", repr(sigma))


def statements() -> dict[str, str]:
    out = {name: statement(name) for name in FINAL_SELECTS}
    out["changed_file_reingest"] = CHANGED_FILES_SQL
    out["late_load_restatements"] = _restatements()
    out["rescue_unexpected_data"] = RESCUED_LINES_SQL
    out["table_scan"] = RAW_TABLE_SQL
    out["stream_append_sink"] = RAW_TABLE_SQL
    return out
