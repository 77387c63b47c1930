"""DuckDB reference SQL for the log queries, over views named after the input tables."""

from __future__ import annotations

from feedweir.plans.sql import json_object_or_null_sql


def _display_text_sql(path: str) -> str:
    return f"""
        CASE WHEN json_type(entry, '{path}') IN ('VARCHAR', 'NULL')
             THEN json_extract_string(entry, '{path}') ELSE {_normalized_json_sql(path)} END"""


def _normalized_json_sql(path: str) -> str:
    return f"CAST(json_normalize(json_extract(entry, '{path}')) AS VARCHAR)"


def _is_non_empty_sql(path: str) -> str:
    empty_values = """'null', '""', '0', '0.0', 'false', '[]', '{}'"""
    return f"coalesce({_normalized_json_sql(path)} NOT IN ({empty_values}), false)"


_CLOCK = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP = rf"\d\d\d\d-\d\d-\d\d[T ]{_CLOCK}:[0-5]\d(\.\d+)?(Z|[+-]{_CLOCK})?"

DECODED_DELIVERIES = rf"""
    WITH texts AS (SELECT *, try(decode(payload)) AS payload_text FROM log_messages),
    entries AS (SELECT *, {json_object_or_null_sql("payload_text")} AS entry FROM texts),
    timed AS (
        SELECT *, json_extract_string(entry, '$.timestamp') AS stamp,
               TRY_CAST(regexp_extract(stamp, '^.{{19}}(\.\d{{1,6}})?') AS TIMESTAMP) AS reading,
               regexp_extract(stamp, '(Z|[+-]\d\d:\d\d)$') AS zone_text
        FROM entries)
    SELECT queue_id, published_at, service_name, payload,
           CASE WHEN payload_text IS NULL THEN 'bad_encoding'
                WHEN entry IS NULL THEN 'not_object'
                WHEN NOT list_has_all(json_keys(entry), ['insertId', 'severity', 'timestamp'])
                THEN 'missing_key'
                WHEN reading IS NULL OR NOT regexp_full_match(stamp, '{_TIMESTAMP}')
                THEN 'bad_timestamp'
                WHEN json_type(entry, '$.protoPayload') <> 'OBJECT'
                  OR (json_type(entry, '$.protoPayload.status') <> 'OBJECT'
                      AND NOT {_is_non_empty_sql("$.textPayload")}) THEN 'bad_proto' END AS reason,
           {_display_text_sql("$.insertId")} AS message_id,
           {_display_text_sql("$.severity")} AS severity,
           CAST(list_position(['DEFAULT', 'DEBUG', 'INFO', 'NOTICE', 'WARNING', 'ERROR', 'CRITICAL',
                               'ALERT', 'EMERGENCY'], upper(severity)) - 1 AS INTEGER)
               AS severity_rank,
           CASE WHEN {_is_non_empty_sql("$.textPayload")} THEN {_display_text_sql("$.textPayload")}
                WHEN {_is_non_empty_sql("$.protoPayload.status.message")}
                THEN {_display_text_sql("$.protoPayload.status.message")}
                WHEN {_is_non_empty_sql("$.jsonPayload")} THEN {_normalized_json_sql("$.jsonPayload")}
                ELSE coalesce({_normalized_json_sql("$.protoPayload")}, '{{}}') END AS text_payload,
           strftime(reading, '%Y-%m-%dT%H:%M') AS publish_time,
           CASE zone_text
                WHEN '' THEN least(
                    timezone('America/New_York', reading),
                    timezone('America/New_York', reading - INTERVAL 1 HOUR) + INTERVAL 1 HOUR)
                WHEN 'Z' THEN timezone('UTC', reading)
                ELSE timezone('UTC', reading - TRY_CAST(ltrim(zone_text, '+') || ':00' AS INTERVAL))
           END AS event_ts
    FROM timed"""

LOG_NORMALIZE = f"""
    SELECT queue_id, message_id, severity, text_payload, publish_time
    FROM ({DECODED_DELIVERIES}) WHERE reason IS NULL"""

LOG_EVENTS = f"""
    SELECT DISTINCT service_name, message_id, event_ts, severity, severity_rank, text_payload
    FROM ({DECODED_DELIVERIES}) WHERE reason IS NULL"""

LOG_BACKLOG_DIGESTS = f"""
    SELECT digest_no, min(queue_id) AS first_queue_id, max(queue_id) AS last_queue_id,
           count(*) AS alerts, 'Pub/Sub Log Alert >= WARNING' AS subject,
           string_agg(concat_ws(' | ', coalesce(message_id, 'null'), coalesce(severity, 'null'),
                                text_payload, publish_time), chr(10) ORDER BY queue_id) AS body_text
    FROM (SELECT *, (row_number() OVER (ORDER BY queue_id) + 99) // 100 AS digest_no
          FROM (SELECT DISTINCT * FROM ({LOG_NORMALIZE})))
    GROUP BY digest_no"""

LOG_RECENT_WARNINGS = f"""
    SELECT * FROM ({LOG_EVENTS})
    WHERE severity_rank >= 4 AND event_ts BETWEEN TIMESTAMPTZ '2024-01-29 12:00:00+00'
                                              AND TIMESTAMPTZ '2024-01-31 12:00:00+00'"""

LOG_DELIVERY_LAG = f"""
    WITH queued AS (
        SELECT service_name, queue_id, count(*) AS copies,
               CASE WHEN reason IS NULL THEN epoch_us(published_at) - epoch_us(event_ts) END
                   AS lag_us
        FROM ({DECODED_DELIVERIES}) GROUP BY ALL),
    services AS (
        SELECT service_name, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS messages,
               count(*) - count(lag_us) AS rejected, count(*) FILTER (lag_us > 600000000) AS late,
               list(lag_us ORDER BY lag_us) FILTER (lag_us IS NOT NULL) AS lags
        FROM queued GROUP BY service_name)
    SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_lag_us,
           lags[(95 * len(lags) + 99) // 100] AS p95_lag_us, lags[-1] AS max_lag_us
    FROM services"""

LOG_VOLUME_ANOMALIES = f"""
    WITH hourly AS (
        SELECT service_name, to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS hour_start,
               count(*) AS errors
        FROM ({LOG_EVENTS}) WHERE severity_rank >= 5 GROUP BY ALL),
    looking_back AS (SELECT *, unnest(range(1, 25)) AS hours FROM hourly WHERE errors >= 5)
    SELECT h.service_name, h.hour_start, h.errors, avg(coalesce(b.errors, 0)) AS baseline_mean,
           stddev_pop(coalesce(b.errors, 0)) AS baseline_sd
    FROM looking_back h
    LEFT JOIN hourly b ON b.service_name IS NOT DISTINCT FROM h.service_name
                      AND b.hour_start = h.hour_start - INTERVAL (h.hours) HOUR
    GROUP BY h.service_name, h.hour_start, h.errors
    HAVING h.errors > baseline_mean + 3 * baseline_sd + 1e-9"""

LOG_ERROR_SIGNATURES = rf"""
    SELECT trim(regexp_replace(translate(
               regexp_replace(split_part(text_payload, chr(10), 1),
                              '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g'),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[ \t]+', ' ', 'g'), ' ') AS signature,
           count(*) AS event_count, count(DISTINCT service_name) AS services,
           min(event_ts) AS first_seen, max(event_ts) AS last_seen, max(severity_rank) AS top_rank
    FROM ({LOG_EVENTS}) WHERE severity_rank >= 4 GROUP BY signature"""
