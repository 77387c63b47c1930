"""Expected results of the listing queries, in DuckDB SQL over views named after the input tables."""

from __future__ import annotations

from feedweir.plans.sql import try_cast_sql, has_text_sql, json_object_or_null_sql

# Maps each listing column to its JSON key in the feed.
JSON_KEYS = {
    "co_list_agent_direct_phone": "CoListAgentDirectPhone",
    "co_list_agent_full_name": "CoListAgentFullName",
    "co_list_office_name": "CoListOfficeName",
    "list_agent_direct_phone": "ListAgentDirectPhone",
    "mfr_current_price": "MFR_CurrentPrice",
    "list_agent_email": "ListAgentEmail",
    "list_agent_full_name": "ListAgentFullName",
    "list_office_name": "ListOfficeName",
    "list_price": "ListPrice",
    "postal_code": "PostalCode",
    "county_or_parish": "CountyOrParish",
    "unparsed_address": "UnparsedAddress",
    "city": "City",
}

PHONE = "list_agent_direct_phone"
PAIR = f"{PHONE}, unparsed_address"
NOTES = "exclude_from_calls, already_called, send_email, notes"
HAS_PAIR = f"{PHONE} <> '' AND unparsed_address <> ''"
IS_PENDING = "originating_system_name = 'mfrmls' AND standard_status = 'Pending'"

_COLUMNS = ", ".join(JSON_KEYS)
_FLAGGED = has_text_sql("exclude_from_calls")
_UNWORKED = "concat(already_called, send_email, notes) = ''"
_NEWEST_HOME = "ingestion_ts DESC NULLS LAST, load_no DESC, home_id DESC"
_NEWEST_NOTE = "ts_job DESC, load_no DESC, note_id DESC"
_HOMES = "(SELECT *, 0 AS load_no FROM sold_homes)"
_HISTORY = "(SELECT *, 0 AS load_no FROM note_history)"
_TODAY, _TOMORROW = "2024-01-31", "2024-02-01"
_DIGITS = rf"""
    nullif(regexp_replace(regexp_replace({PHONE}, '[^0-9]', '', 'g'), '^1(\d{{10}})$', '\1'), '')"""


def _timestamp_sql(day: str, hours: int) -> str:
    return f"(TIMESTAMPTZ '{day} 00:00:00+00' + INTERVAL ({hours}) HOUR)"


def _field_sql(column: str, key: str) -> tuple[str, str]:
    json_type = f"json_type(record, '$.{key}')"
    sql_type = "double" if "price" in column else "string"
    value = try_cast_sql(f"json_extract(record, '$.{key}')", sql_type)
    error = f"CASE WHEN {json_type} <> 'NULL' AND {column} IS NULL THEN ['{key}', 'bad_value'] END"
    if column == "county_or_parish":
        whitespace = r"[\t-\r\x{85}\pZ]*"
        value = f"""CASE WHEN {value} = '' THEN '' ELSE
            nullif(regexp_extract({value}, '^{whitespace}(Seminole|Orange){whitespace}$', 1), '') END"""
        error = f"""CASE WHEN {column} IS NULL THEN
            ['{key}', CASE WHEN {json_type} = 'VARCHAR' THEN 'not_allowed' ELSE 'bad_value' END] END"""
    if "price" not in column:
        value = f"CASE WHEN record IS NOT NULL AND {json_type} IS NULL THEN '' ELSE {value} END"
    return f"{value} AS {column}", error


def _validation_sql(records: str) -> str:
    values, errors = zip(
        *(_field_sql(column, key) for column, key in JSON_KEYS.items()), strict=True
    )
    return f"""
        SELECT *, len(errors) = 0 AS valid FROM (
            SELECT *, CASE WHEN record IS NULL THEN [['$', 'not_object']]
                ELSE list_filter([{", ".join(errors)}], lambda e: e IS NOT NULL) END AS errors
            FROM (SELECT *, {", ".join(values)}
                  FROM (SELECT *, {json_object_or_null_sql("raw_json")} AS record FROM {records})))"""


def _latest_per_key_sql(rows: str, keys: str, order: str) -> str:
    row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order})"
    return f"(SELECT * FROM {rows} QUALIFY {row_number} = 1)"


def _capture_notes_sql(history: str, sheet: str, day: str, load_no: int) -> str:
    return f"""(
        SELECT * FROM {history} UNION ALL BY NAME
        SELECT sheet_row AS note_id, {PAIR}, {NOTES}, {_timestamp_sql(day, 12)} AS ts_job, {load_no} AS load_no
        FROM {sheet} WHERE concat({NOTES}) <> '')"""


def _ingest_sql(homes: str, day: str, load_no: int) -> str:
    return f"""(
        SELECT * FROM {homes} UNION ALL BY NAME
        SELECT record_id AS home_id, {_COLUMNS}, {_timestamp_sql(day, 12)} AS ingestion_ts,
               {load_no} AS load_no
        FROM ({_validation_sql("listing_feed")})
        WHERE valid AND {IS_PENDING} AND modification_ts >= {_timestamp_sql(day, -24)})"""


def _merged(homes: str, history: str) -> str:
    listing_note_sql = (
        "CASE WHEN l.note_id IS NOT NULL THEN l.{0} ELSE h.{0} END AS {0}".format
    )
    return f"""(
        SELECT h.* REPLACE (
                   CASE WHEN l.note_id IS NOT NULL THEN l.exclude_from_calls
                        WHEN a.note_id IS NOT NULL THEN a.exclude_from_calls
                        ELSE h.exclude_from_calls END AS exclude_from_calls,
                   {listing_note_sql("already_called")}, {listing_note_sql("send_email")}, {listing_note_sql("notes")}),
               a.note_id AS agent_note_id, l.note_id AS listing_note_id
        FROM {homes} h
        LEFT JOIN {_latest_per_key_sql(history, PHONE, _NEWEST_NOTE)} a ON h.{PHONE} = a.{PHONE}
        LEFT JOIN {_latest_per_key_sql(history, PAIR, _NEWEST_NOTE)} l
            ON h.{PHONE} = l.{PHONE} AND h.unparsed_address = l.unparsed_address)"""


def _is_stale_sql(day: str) -> str:
    return f"coalesce({_UNWORKED} AND ingestion_ts < {_timestamp_sql(day, 0)}, false)"


def _sync_sql(homes: str, history: str, day: str) -> str:
    return f"""(
        SELECT * EXCLUDE (agent_note_id, listing_note_id) FROM {_merged(homes, history)}
        WHERE NOT {_FLAGGED} AND NOT {_is_stale_sql(day)})"""


def _call_list_sql(homes: str) -> str:
    return f"SELECT {_COLUMNS}, {NOTES} FROM {_latest_per_key_sql(homes, 'unparsed_address', _NEWEST_HOME)}"


def _sheet_cells_sql(columns: str) -> str:
    return ", ".join(
        name if "price" in name else f"coalesce({name}, '') AS {name}"
        for name in columns.split(", ")
    )


_CURRENT_HOMES = f"""(
    SELECT * FROM {_latest_per_key_sql(_HOMES, "unparsed_address", _NEWEST_HOME)}
    WHERE unparsed_address <> '')"""

LISTING_VALIDATE = (
    f"SELECT record_id, {_COLUMNS} FROM ({_validation_sql('listing_feed')}) WHERE valid"
)

LISTING_QUARANTINE = f"""
    SELECT record_id, error[1] AS field_name, listing_key, error[2] AS error_code, raw_json
    FROM (SELECT *, unnest(errors) AS error FROM ({_validation_sql("listing_feed")}))"""

LISTING_BATCH_RECONCILE = f"""
    SELECT originating_system_name, CAST(timezone('UTC', modification_ts) AS DATE) AS batch_date,
           count(*) AS total_records, count(*) FILTER (valid) AS valid_records,
           count(*) FILTER (NOT valid) AS invalid_records,
           count(*) FILTER (errors = [['CountyOrParish', 'not_allowed']]) AS out_of_area,
           valid_records > 0 AS passed
    FROM ({_validation_sql("listing_feed")}) GROUP BY originating_system_name, batch_date"""

LISTING_INGEST = f"""
    SELECT CASE load_no WHEN 0 THEN 'stored' ELSE 'feed' END AS origin, home_id AS origin_id,
           {_COLUMNS}, ingestion_ts, {NOTES}
    FROM {_ingest_sql(_HOMES, _TODAY, 1)}"""

_WALK = f"""
    WITH RECURSIVE attempts AS (
        SELECT * FROM listing_pages
        QUALIFY row_number() OVER (PARTITION BY pull_id, page_link ORDER BY response_id) <= 3),
    decided AS (
        SELECT pull_id, page_link,
               first(CASE WHEN http_status = 200 THEN {json_object_or_null_sql("body_text")} END
                     ORDER BY response_id) FILTER (http_status NOT IN (429, 500, 502, 503, 504))
                   AS body
        FROM attempts GROUP BY pull_id, page_link),
    cursor_pages AS (
        SELECT *, {try_cast_sql("link", "string")} AS next_link
        FROM (SELECT *, json_extract(body, '$."@odata.nextLink"') AS link FROM decided)),
    walk AS (
        SELECT *, 1 AS page_no, CAST([] AS VARCHAR[]) AS seen
        FROM cursor_pages WHERE page_link IS NULL
        UNION ALL
        SELECT p.*, w.page_no + 1, list_append(w.seen, p.page_link)
        FROM walk w JOIN cursor_pages p ON p.pull_id = w.pull_id AND p.page_link = w.next_link
        WHERE NOT list_contains(w.seen, p.page_link)),
    pulls AS (
        SELECT pull_id,
               last(CASE WHEN page_no IS NULL THEN 'missing' WHEN body IS NULL THEN 'failed'
                         WHEN link IS NULL THEN 'complete'
                         WHEN list_contains(seen, next_link) THEN 'loop' ELSE 'missing' END
                    ORDER BY page_no) AS outcome,
               count(body) AS pages_read,
               CAST(coalesce(sum(json_array_length(body, '$.value')), 0) AS BIGINT) AS record_count,
               size - pages_read AS pages_unread
        FROM (SELECT pull_id, count(*) AS size FROM cursor_pages GROUP BY pull_id)
        LEFT JOIN walk USING (pull_id) GROUP BY pull_id, size)"""

LISTING_CURSOR_WALK = f"{_WALK} SELECT * FROM pulls"

LISTING_CURSOR_INGEST = f"""{_WALK},
    records AS (
        SELECT pull_id, page_no,
               CAST(generate_subscripts(json_extract(body, '$.value[*]'), 1) - 1 AS INTEGER)
                   AS item_no,
               CAST(unnest(json_extract(body, '$.value[*]')) AS VARCHAR) AS raw_json
        FROM walk JOIN pulls USING (pull_id) WHERE outcome = 'complete')
    SELECT pull_id, page_no, item_no, {_COLUMNS}, ingestion_ts
    FROM ({_validation_sql("records")})
    JOIN (SELECT pull_id, max(requested_at) AS ingestion_ts FROM listing_pages GROUP BY pull_id)
        USING (pull_id)
    WHERE valid"""

_HISTORY_TODAY = _capture_notes_sql(_HISTORY, "call_sheet", _TODAY, 1)

NOTES_CAPTURE = f"""
    SELECT CASE load_no WHEN 0 THEN 'history' ELSE 'sheet' END AS origin, note_id AS origin_id,
           {PAIR}, {NOTES}, ts_job
    FROM {_HISTORY_TODAY}"""

_DIFFERING = ", ".join(
    f"CASE WHEN s.{note} <> coalesce(n.{note}, '') THEN '{note}' END"
    for note in NOTES.split(", ")
)

SHEET_EDIT_DIFF = f"""
    SELECT sheet_row, {PAIR}, note_id,
           CASE WHEN note_id IS NULL THEN 'new'
                WHEN s.exclude_from_calls || s.already_called || s.send_email || s.notes = ''
                THEN 'cleared' ELSE 'changed' END AS edit_kind,
           concat_ws(',', {_DIFFERING}) AS changed_columns
    FROM call_sheet s LEFT JOIN {_latest_per_key_sql(_HISTORY, PAIR, _NEWEST_NOTE)} n USING ({PAIR})
    WHERE changed_columns <> ''"""

NOTE_HISTORY_COMPACTION = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY {PAIR} ORDER BY ts_job, note_id) AS place,
               row_number() OVER (PARTITION BY {PAIR}, {NOTES} ORDER BY ts_job, note_id) AS alike
        FROM (SELECT note_id, ts_job, {PAIR}, {_sheet_cells_sql(NOTES)} FROM note_history))
    SELECT arg_min(note_id, place) AS first_note_id, {PAIR}, {NOTES}, min(ts_job) AS valid_from,
           max(ts_job) AS last_seen,
           lead(min(ts_job)) OVER (PARTITION BY {PAIR} ORDER BY min(place)) AS valid_to,
           count(*) AS copies
    FROM placed GROUP BY {PAIR}, {NOTES}, place - alike"""

NOTES_AS_OF_INGESTION = f"""
    WITH visible AS (
        SELECT h.home_id, n.*, h.unparsed_address = n.unparsed_address AS same_address
        FROM sold_homes h JOIN {_HISTORY} n ON h.{PHONE} = n.{PHONE} AND ts_job <= ingestion_ts)
    SELECT home_id, a.note_id AS agent_note_id,
           {has_text_sql("a.exclude_from_calls")} AS agent_opted_out, l.note_id AS listing_note_id,
           l.exclude_from_calls, l.already_called, l.send_email, l.notes
    FROM sold_homes
    LEFT JOIN {_latest_per_key_sql("visible", "home_id", _NEWEST_NOTE)} a USING (home_id)
    LEFT JOIN {_latest_per_key_sql("visible WHERE same_address", "home_id", _NEWEST_NOTE)} l USING (home_id)"""

_SURVIVORS = _sync_sql(_HOMES, _HISTORY, _TODAY)

ANNOTATION_SYNC = f"SELECT * EXCLUDE (load_no) FROM {_SURVIVORS}"

SYNC_DELETE_AUDIT = f"""
    SELECT home_id, {PAIR}, ingestion_ts,
           CASE WHEN NOT {_FLAGGED} THEN 'stale'
                WHEN listing_note_id IS NOT NULL THEN 'listing_optout'
                WHEN agent_note_id IS NOT NULL THEN 'agent_optout' ELSE 'stored_flag' END AS reason,
           CASE reason WHEN 'listing_optout' THEN listing_note_id
                       WHEN 'agent_optout' THEN agent_note_id END AS note_id
    FROM {_merged(_HOMES, _HISTORY)} WHERE {_FLAGGED} OR {_is_stale_sql(_TODAY)}"""

_HOMES_TODAY = _sync_sql(_ingest_sql(_HOMES, _TODAY, 1), _HISTORY_TODAY, _TODAY)

CALL_LIST_CYCLE = _call_list_sql(_HOMES_TODAY)

_HEADERS = JSON_KEYS | {note: note.upper() for note in NOTES.split(", ")}
_SAME_TEXT = "coalesce(o.{0}, '') = coalesce(n.{0}, '')"
_SAME_PRICE = r"""
    coalesce(o.{0}, '') = '' AND n.{0} IS NULL OR TRY_CAST(o.{0} AS DOUBLE) = n.{0}
        AND regexp_full_match(o.{0}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')"""
_IF_CHANGED = ", ".join(
    f"if({(_SAME_PRICE if name.endswith('_price') else _SAME_TEXT).format(name)}, NULL, '{header}')"
    for name, header in _HEADERS.items()
)

WORKSHEET_REPUBLISH = f"""
    WITH o AS (FROM call_sheet
               QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY unparsed_address)),
    n AS ({CALL_LIST_CYCLE})
    SELECT unparsed_address,
           CASE WHEN o.unparsed_address IS NULL THEN 'added'
                WHEN n.unparsed_address IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           list_filter([{_IF_CHANGED}], lambda header: header IS NOT NULL) AS changed_headers
    FROM o FULL JOIN n USING (unparsed_address)
    WHERE unparsed_address <> '' AND len(changed_headers) > 0"""

CALL_LIST_FROM_PULLS = f"""
    WITH homes AS (
        SELECT * FROM {_HOMES} UNION ALL BY NAME
        SELECT row_number() OVER (ORDER BY pull_id, page_no, item_no) AS home_id, {_COLUMNS},
               {_timestamp_sql(_TODAY, 12)} AS ingestion_ts, 1 AS load_no
        FROM ({LISTING_CURSOR_INGEST}))
    {_call_list_sql(_sync_sql("homes", _HISTORY_TODAY, _TODAY))}"""

CALL_LIST_NEXT_DAY = f"""
    WITH homes AS {_HOMES_TODAY},
    sheet AS (
        SELECT sheet_row, {_sheet_cells_sql(f"{PAIR}, {NOTES}")}
        FROM (SELECT *, row_number() OVER (ORDER BY unparsed_address NULLS FIRST) AS sheet_row
              FROM ({_call_list_sql("homes")}))),
    history AS {_capture_notes_sql(_HISTORY_TODAY, "sheet", _TOMORROW, 2)}
    {_call_list_sql(_sync_sql(_ingest_sql("homes", _TOMORROW, 2), "history", _TOMORROW))}"""

LATEST_LISTING_PER_ADDRESS = _call_list_sql(_HOMES)

CALL_LIST_EXPORT = f"SELECT {_sheet_cells_sql(f'{_COLUMNS}, {NOTES}')} FROM ({LATEST_LISTING_PER_ADDRESS})"

CALL_LIST_BACKFILL = f"""
    WITH runs AS (
        SELECT DATE '2024-01-01' + CAST(n AS INTEGER) AS run_date,
               {_timestamp_sql("2024-01-01", 12)} + INTERVAL (24 * n) HOUR AS run_time
        FROM range(31) days (n)),
    appended AS (
        SELECT record_id, {PAIR}, run_date AS appended_on
        FROM ({_validation_sql("listing_feed")})
        JOIN runs ON modification_ts >= run_time - INTERVAL 36 HOUR AND modification_ts < run_time
        WHERE valid AND {IS_PENDING}),
    visible AS (SELECT * FROM {_HISTORY} JOIN runs ON ts_job <= run_time),
    daily AS (
        SELECT h.*, r.run_date,
               CASE WHEN l.note_id IS NULL THEN {has_text_sql("a.exclude_from_calls")}
                    ELSE {has_text_sql("l.exclude_from_calls")} END AS flagged,
               flagged OR (r.run_date > appended_on
                           AND concat(l.already_called, l.send_email, l.notes) = '') AS deleted
        FROM appended h JOIN runs r ON r.run_date >= appended_on
        LEFT JOIN {_latest_per_key_sql("visible", f"run_date, {PHONE}", _NEWEST_NOTE)} a
            ON a.run_date = r.run_date AND a.{PHONE} = h.{PHONE}
        LEFT JOIN {_latest_per_key_sql("visible", f"run_date, {PAIR}", _NEWEST_NOTE)} l
            ON l.run_date = r.run_date AND l.{PHONE} = h.{PHONE}
           AND l.unparsed_address = h.unparsed_address),
    lived AS (
        SELECT * FROM daily
        QUALIFY (run_date > min(run_date) FILTER (deleted)
                            OVER (PARTITION BY record_id, appended_on)) IS NOT TRUE)
    SELECT run_date, count(*) FILTER (appended_on = run_date) AS appended,
           count(*) FILTER (flagged) AS deleted_flagged,
           count(*) FILTER (deleted AND NOT flagged) AS deleted_stale,
           count(*) FILTER (NOT deleted) AS stored_rows,
           count(DISTINCT [unparsed_address]) FILTER (NOT deleted) AS published
    FROM runs LEFT JOIN lived USING (run_date) GROUP BY run_date"""

LISTING_PRICE_CHANGES = f"""
    SELECT *, (new_price - old_price) / old_price AS change_ratio,
           CAST(row_number() OVER (PARTITION BY {PAIR} ORDER BY ingestion_ts, home_id) AS INTEGER)
               AS change_no
    FROM (SELECT home_id, {PAIR}, ingestion_ts,
                 lag(list_price) OVER (PARTITION BY {PAIR} ORDER BY ingestion_ts, home_id)
                     AS old_price,
                 list_price AS new_price
          FROM sold_homes WHERE ingestion_ts IS NOT NULL AND list_price > 0 AND {HAS_PAIR})
    WHERE old_price <> new_price"""

LISTING_STATUS_SPELLS = """
    WITH placed AS (
        SELECT *,
               row_number() OVER (PARTITION BY listing_key ORDER BY modification_ts, record_id)
                   AS place,
               row_number() OVER (PARTITION BY listing_key, standard_status
                                  ORDER BY modification_ts, record_id) AS alike
        FROM listing_feed WHERE modification_ts IS NOT NULL AND standard_status IS NOT NULL)
    SELECT listing_key, CAST(row_number() OVER spells AS INTEGER) AS spell_no, standard_status,
           min(modification_ts) AS started_at, lead(min(modification_ts)) OVER spells AS ended_at,
           lead(standard_status) OVER spells AS next_status, count(*) AS versions
    FROM placed GROUP BY listing_key, standard_status, place - alike
    WINDOW spells AS (PARTITION BY listing_key ORDER BY min(place))"""

MARKET_PRICE_ROLLUP = f"""
    SELECT CAST(3 - bit_count(grouping(county_or_parish, city, postal_code)) AS INTEGER) AS depth,
           county_or_parish, city, postal_code, count(*) AS homes, sum(list_price) AS total_price,
           avg(list_price) AS mean_price, median(list_price) AS median_price
    FROM {_CURRENT_HOMES} WHERE list_price > 0
    GROUP BY ROLLUP (county_or_parish, city, postal_code) HAVING homes > 0"""

OFFICE_MARKET_SHARE = f"""
    SELECT left(postal_code, 5) AS postal_area,
           CAST(row_number() OVER (PARTITION BY postal_area
                                   ORDER BY count(*) DESC, list_office_name) AS INTEGER) AS place,
           list_office_name, count(*) AS homes,
           count(*) / sum(count(*)) OVER (PARTITION BY postal_area) AS market_share
    FROM {_CURRENT_HOMES} WHERE postal_code <> '' AND list_office_name <> ''
    GROUP BY postal_area, list_office_name QUALIFY place <= 5"""

AGENT_OPTOUT_REGISTER = f"""
    SELECT {PHONE}, note_id, ts_job, exclude_from_calls, {_FLAGGED} AS opted_out,
           bool_or({_FLAGGED}) OVER (PARTITION BY {PHONE}) AS ever_opted_out,
           count(*) OVER run AS tied_notes,
           bool_or({_FLAGGED}) OVER run AND NOT bool_and({_FLAGGED}) OVER run AS conflicting
    FROM {_HISTORY} WHERE {PHONE} IS NOT NULL WINDOW run AS (PARTITION BY {PHONE}, ts_job)
    QUALIFY row_number() OVER (PARTITION BY {PHONE} ORDER BY {_NEWEST_NOTE}) = 1"""

OPTOUT_LEAKS = f"""
    WITH spelled AS (SELECT *, {_DIGITS} AS phone_digits FROM {_HISTORY}),
    opt_outs AS (
        SELECT phone_digits, note_id AS optout_note_id
        FROM {_latest_per_key_sql("spelled", "phone_digits", _NEWEST_NOTE)} WHERE {_FLAGGED})
    SELECT home_id, {PAIR}, phone_digits, optout_note_id,
           CASE WHEN noted THEN 'listing_note' ELSE 'phone_spelling' END AS cause
    FROM (SELECT *, {_DIGITS} AS phone_digits FROM {_SURVIVORS}) JOIN opt_outs USING (phone_digits)
    LEFT JOIN (SELECT DISTINCT {PAIR}, true AS noted FROM note_history) USING ({PAIR})"""

AGENT_CALL_QUEUE = f"""
    SELECT {PHONE}, count(*) FILTER (is_open) AS open_listings,
           count(*) FILTER (NOT is_open) AS called_listings,
           coalesce(sum(list_price) FILTER (is_open), 0) AS open_value,
           (list(unparsed_address ORDER BY list_price DESC NULLS LAST, home_id DESC)
            FILTER (is_open))[:3] AS top_addresses
    FROM (SELECT *, NOT {has_text_sql("already_called")} AS is_open
          FROM {_latest_per_key_sql(_SURVIVORS, "unparsed_address", _NEWEST_HOME)})
    WHERE {HAS_PAIR} GROUP BY {PHONE} HAVING open_listings > 0"""

OUTREACH_FUNNEL = f"""
    SELECT list_office_name, count(*) AS listings, count(note_id) AS annotated,
           count(*) FILTER (n.already_called <> '') AS called,
           count(*) FILTER (n.send_email <> '') AS to_email,
           count(*) FILTER (n.exclude_from_calls <> '') AS opted_out, called / listings AS call_rate
    FROM {_latest_per_key_sql(_HOMES, PAIR, _NEWEST_HOME)} h
    LEFT JOIN {_latest_per_key_sql(_HISTORY, PAIR, _NEWEST_NOTE)} n USING ({PAIR})
    WHERE {HAS_PAIR} GROUP BY list_office_name"""

ADDRESS_COLLISIONS = f"""
    SELECT first(home_id ORDER BY {_NEWEST_HOME}) AS kept_home_id, unparsed_address,
           count(DISTINCT [city, left(postal_code, 5)]) FILTER (city <> '' AND postal_code <> '')
               AS places,
           count(*) AS stored_rows, count(DISTINCT nullif({PHONE}, '')) AS agents
    FROM {_HOMES} GROUP BY unparsed_address HAVING places > 1"""

ADDRESS_DUPLICATE_GROUPS = rf"""
    SELECT home_id, unparsed_address, address_key,
           count(*) OVER (PARTITION BY address_key) AS spellings,
           first_value(home_id) OVER (PARTITION BY address_key ORDER BY {_NEWEST_HOME})
               AS keep_home_id
    FROM (SELECT *, trim(regexp_replace(lower(unparsed_address), '[ \t\r\n.,#]+', ' ', 'g'), ' ')
                        AS address_key
          FROM {_CURRENT_HOMES})
    WHERE address_key <> '' QUALIFY spellings > 1"""

AGENT_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT {_DIGITS} AS digits,
               nullif(lower(trim(list_agent_email, ' ')), '') AS mailbox
        FROM sold_homes WHERE digits IS NOT NULL),
    reached AS (
        SELECT digits AS phone_digits, digits FROM uses
        UNION
        SELECT phone_digits, b.digits
        FROM reached JOIN uses a USING (digits) JOIN uses b ON a.mailbox = b.mailbox)
    SELECT phone_digits, min(digits) AS cluster_key, count(DISTINCT digits) AS phones,
           count(DISTINCT mailbox) AS mailboxes, count(flagged) > 0 AS ever_opted_out
    FROM reached JOIN uses USING (digits)
    LEFT JOIN (SELECT DISTINCT {_DIGITS} AS digits, true AS flagged
               FROM note_history WHERE {_FLAGGED}) USING (digits)
    GROUP BY phone_digits"""

COLISTING_INFLUENCE = f"""
    WITH RECURSIVE shown AS (
        SELECT {PHONE} AS phone, co_list_agent_direct_phone AS partner FROM sold_homes
        WHERE phone <> '' AND partner <> '' AND phone <> partner),
    links AS (SELECT phone, partner FROM shown UNION SELECT partner, phone FROM shown),
    ranks AS (
        SELECT 0 AS iteration, phone, count(*) AS partners, count(*) OVER () AS n,
               1 / n AS influence
        FROM links GROUP BY phone
        UNION ALL
        SELECT iteration + 1, partner, count(*), n, 0.15 / n + 0.85 * sum(influence / partners)
        FROM ranks JOIN links USING (phone) WHERE iteration < 20 GROUP BY iteration, partner, n)
    SELECT phone, partners, influence FROM ranks WHERE iteration = 20"""

SHEET_SCAN = "SELECT * FROM call_sheet"

ANY_ANNOTATED_FILTER = f"""
    SELECT sheet_row, {PAIR}, {NOTES} FROM call_sheet WHERE concat({NOTES}) <> ''"""

CHANGED_SINCE_FILTER = f"""
    SELECT * FROM listing_feed WHERE {IS_PENDING} AND modification_ts >= {_timestamp_sql(_TODAY, -24)}"""

PROJECT_WITH_DEFAULTS = (
    f"SELECT record_id, {_COLUMNS} FROM ({_validation_sql('listing_feed')})"
)
ALLOWLIST_TRIM = f"SELECT record_id, county_or_parish FROM ({PROJECT_WITH_DEFAULTS})"
STAMP_BATCH = f"SELECT * EXCLUDE (load_no) FROM {_ingest_sql(_HOMES, _TODAY, 1)} WHERE load_no = 1"

LATEST_NOTE_PER_AGENT = f"""
    SELECT {PHONE}, note_id, {NOTES} FROM {_latest_per_key_sql(_HISTORY, PHONE, _NEWEST_NOTE)}"""

LATEST_NOTE_PER_LISTING = f"""
    SELECT {PAIR}, note_id, {NOTES} FROM {_latest_per_key_sql(_HISTORY, PAIR, _NEWEST_NOTE)}"""

_TAKEN = "CASE WHEN note_id IS NULL THEN h.{0} ELSE n.{0} END AS {0}".format

MERGE_UPDATE_BY_KEY = f"""
    SELECT h.* REPLACE ({_TAKEN("exclude_from_calls")})
    FROM sold_homes h LEFT JOIN ({LATEST_NOTE_PER_AGENT}) n USING ({PHONE})"""

MERGE_UPDATE_BY_PAIR = f"""
    SELECT h.* REPLACE ({", ".join(map(_TAKEN, NOTES.split(", ")))})
    FROM sold_homes h LEFT JOIN ({LATEST_NOTE_PER_LISTING}) n USING ({PAIR})"""

DELETE_FLAGGED = f"SELECT * FROM sold_homes WHERE NOT {_FLAGGED}"
PURGE_STALE = f"SELECT * FROM sold_homes WHERE NOT {_is_stale_sql(_TODAY)}"
