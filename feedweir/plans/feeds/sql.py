"""DuckDB SQL equivalents of the feed reports, over views named after the input tables."""

from __future__ import annotations

from feedweir.plans.listings.sql import JSON_KEYS, LISTING_QUARANTINE
from feedweir.plans.logs.sql import DECODED_DELIVERIES, LOG_EVENTS
from feedweir.plans.movies.sql import FIELDS, MOVIE_QUARANTINE
from feedweir.plans.sql import json_object_or_null_sql

REJECT_REASON_SUMMARY = f"""
    WITH rejects AS (
        SELECT 'movies' AS feed, field_name, error_code, record_id,
               (SELECT count(*) FROM movie_bronze) AS size
        FROM ({MOVIE_QUARANTINE})
        UNION ALL
        SELECT 'listings', field_name, error_code, record_id, (SELECT count(*) FROM listing_feed)
        FROM ({LISTING_QUARANTINE})
        UNION ALL
        SELECT 'logs', '$', reason, queue_id, (SELECT count(DISTINCT queue_id) FROM log_messages)
        FROM ({DECODED_DELIVERIES}) WHERE reason IS NOT NULL)
    SELECT feed, field_name, error_code, count(DISTINCT record_id) AS rejected,
           rejected / size AS rejected_share, min(record_id) AS first_id
    FROM rejects GROUP BY feed, field_name, error_code, size"""

FEED_SCHEMA_DRIFT = f"""
    WITH records AS (
        SELECT 'movies' AS feed, run_date AS day, raw_json, {list(FIELDS)} AS own FROM movie_bronze
        UNION ALL
        SELECT 'listings', CAST(timezone('UTC', modification_ts) AS DATE), raw_json,
               {list(JSON_KEYS.values())}
        FROM listing_feed),
    members AS (
        SELECT feed, day, own, unnest(json_keys(record)) AS json_key,
               unnest(json_type(record, '$.*')) AS kind
        FROM (SELECT *, {json_object_or_null_sql("raw_json")} AS record FROM records))
    SELECT feed, json_key,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
           count(*) AS record_count, min(day) AS first_date, max(day) AS last_date,
           list_contains(own, json_key) AS in_schema
    FROM members GROUP BY ALL"""

FETCH_FAILURE_CONTEXT = f"""
    WITH requests AS (
        SELECT 'movies' AS feed, response_id, requested_at, http_status FROM movie_pages
        UNION ALL SELECT 'listings', response_id, requested_at, http_status FROM listing_pages),
    errors AS (SELECT event_ts FROM ({LOG_EVENTS}) WHERE severity_rank >= 5)
    SELECT feed, response_id, requested_at, http_status,
           count(*) FILTER (event_ts < requested_at) AS errors_before,
           count(*) FILTER (event_ts >= requested_at) AS errors_after,
           first(event_ts ORDER BY abs(epoch_us(event_ts) - epoch_us(requested_at)), event_ts)
               AS nearest_error_ts
    FROM requests LEFT JOIN errors ON event_ts BETWEEN requested_at - INTERVAL 15 MINUTE
                                                   AND requested_at + INTERVAL 15 MINUTE
    WHERE http_status IS DISTINCT FROM 200 GROUP BY feed, response_id, requested_at, http_status"""
