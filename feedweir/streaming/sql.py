"""DuckDB reference SQL for the final streaming results, over views named after the input tables."""

from __future__ import annotations

from feedweir.plans.listings.sql import (
    HAS_PAIR,
    IS_PENDING,
    LATEST_NOTE_PER_AGENT,
    LATEST_NOTE_PER_LISTING,
    LISTING_VALIDATE,
    NOTES,
    PAIR,
    PHONE,
)
from feedweir.plans.logs.sql import DECODED_DELIVERIES, LOG_EVENTS
from feedweir.plans.movies.sql import SNAPSHOTS_BY_DAY

LOG_DEAD_LETTERS = f"""
    SELECT queue_id, reason, count(*) AS deliveries, published_at, service_name, payload
    FROM ({DECODED_DELIVERIES}) WHERE reason IS NOT NULL GROUP BY ALL"""

STREAM_LOG_EVENTS = LOG_EVENTS

STREAM_LOG_WINDOW_COUNTS = f"""
    SELECT service_name, to_timestamp((floor(epoch(event_ts) / 900) - back) * 900) AS window_start,
           count(*) AS event_count, count(*) FILTER (severity_rank = 4) AS warnings,
           count(*) FILTER (severity_rank >= 5) AS errors, max(severity_rank) AS top_rank
    FROM (SELECT *, unnest(range(4)) AS back FROM ({LOG_EVENTS})) GROUP BY ALL"""

STREAM_LOG_INCIDENTS = f"""
    WITH errors AS (
        SELECT *, lag(event_ts) OVER (PARTITION BY service_name ORDER BY event_ts) AS time_before
        FROM ({LOG_EVENTS}) WHERE severity_rank >= 5),
    numbered AS (
        SELECT *, count(*) FILTER (event_ts > time_before + INTERVAL 10 MINUTE)
                  OVER (PARTITION BY service_name ORDER BY event_ts) AS incident
        FROM errors)
    SELECT service_name, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS errors,
           count(DISTINCT text_payload) AS distinct_texts, max(severity_rank) AS top_rank
    FROM numbered GROUP BY service_name, incident"""

STREAM_ALERT_COOLDOWN = f"""
    WITH RECURSIVE warnings AS (
        SELECT *,
               row_number() OVER (PARTITION BY service_name ORDER BY published_at, queue_id) AS n,
               count(*) OVER (PARTITION BY service_name ORDER BY epoch_us(published_at)
                              RANGE BETWEEN CURRENT ROW AND 1799999999 FOLLOWING) AS covered
        FROM (SELECT DISTINCT queue_id, service_name, published_at, text_payload
              FROM ({DECODED_DELIVERIES}) WHERE reason IS NULL AND severity_rank >= 4)),
    fired AS (
        SELECT * FROM warnings WHERE n = 1
        UNION ALL
        SELECT w.* FROM fired f
        JOIN warnings w ON w.service_name IS NOT DISTINCT FROM f.service_name
                       AND w.n = f.n + f.covered)
    SELECT queue_id, service_name, published_at, text_payload, covered - 1 AS suppressed
    FROM fired"""

STREAM_SILENT_SERVICES = """
    WITH gaps AS (
        SELECT service_name, published_at AS last_heard,
               lead(published_at) OVER (PARTITION BY service_name ORDER BY published_at)
                   AS resumed_at,
               epoch_us(coalesce(resumed_at, TIMESTAMPTZ '2024-01-31 12:00:00+00'))
                   - epoch_us(published_at) AS length_us
        FROM log_messages
        WHERE service_name IS NOT NULL AND published_at <= TIMESTAMPTZ '2024-01-31 12:00:00+00')
    SELECT service_name, last_heard, resumed_at, length_us // 60000000 AS silent_minutes
    FROM gaps WHERE length_us > 43200000000"""

STREAM_GOLD_UPSERT = f"""
    SELECT id, first_value(title) OVER by_day AS title,
           first_value(release_date) OVER by_day AS release_date, popularity, vote_average,
           vote_count, min(run_date) OVER by_day AS first_seen, run_date AS last_seen
    FROM ({SNAPSHOTS_BY_DAY}) WINDOW by_day AS (PARTITION BY id ORDER BY run_date)
    QUALIFY lead(run_date) OVER by_day IS NULL"""

STREAM_NOTE_STATE = f"""
    SELECT {PAIR}, note_id, ts_job, {NOTES}, min(ts_job) OVER listing AS first_noted,
           count(*) OVER listing AS note_rows
    FROM note_history WHERE {PHONE} IS NOT NULL AND unparsed_address IS NOT NULL
    WINDOW listing AS (PARTITION BY {PAIR} ORDER BY ts_job, note_id)
    QUALIFY lead(note_id) OVER listing IS NULL"""

STREAM_LISTING_STATE = f"""
    SELECT listing_key, record_id, modification_ts, valid.* EXCLUDE (record_id)
    FROM (SELECT * FROM listing_feed WHERE originating_system_name = 'mfrmls'
          QUALIFY row_number() OVER (PARTITION BY listing_key
                                     ORDER BY modification_ts DESC NULLS LAST, record_id DESC) = 1)
    JOIN ({LISTING_VALIDATE}) valid USING (record_id) WHERE standard_status = 'Pending'"""

STREAM_CALLABLE_LISTINGS = f"""
    SELECT record_id, listing_key, {PAIR}, list_price, l.already_called, l.send_email, l.notes
    FROM listing_feed JOIN ({LISTING_VALIDATE}) USING (record_id)
    LEFT JOIN ({LATEST_NOTE_PER_LISTING}) l USING ({PAIR})
    LEFT JOIN ({LATEST_NOTE_PER_AGENT}) a USING ({PHONE})
    WHERE {IS_PENDING}
      AND coalesce(CASE WHEN l.note_id IS NULL THEN a.exclude_from_calls
                        ELSE l.exclude_from_calls END, '') = ''"""

STREAM_FIRST_CONTACT = f"""
    SELECT home_id, ingestion_ts, note_id, ts_job AS called_at,
           (epoch_us(ts_job) - epoch_us(ingestion_ts)) // 60000000 AS wait_minutes
    FROM (SELECT * FROM sold_homes WHERE ingestion_ts IS NOT NULL AND {HAS_PAIR}) h
    LEFT JOIN (SELECT * FROM note_history WHERE already_called <> '') n
        ON h.{PHONE} = n.{PHONE} AND h.unparsed_address = n.unparsed_address
       AND ts_job BETWEEN ingestion_ts AND ingestion_ts + INTERVAL 72 HOUR
    QUALIFY row_number() OVER (PARTITION BY home_id ORDER BY ts_job, note_id) = 1"""
