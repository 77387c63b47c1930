"""What the movie queries return, in DuckDB SQL over views named as the input tables."""

from __future__ import annotations

from feedweir.plans.sql import try_cast_sql, json_object_or_null_sql

# The movie fields and their types.
FIELDS = {
    "id": "bigint",
    "adult": "boolean",
    "backdrop_path": "string",
    "genre_ids": "array<bigint>",
    "original_language": "string",
    "original_title": "string",
    "overview": "string",
    "popularity": "double",
    "poster_path": "string",
    "release_date": "date",
    "title": "string",
    "video": "boolean",
    "vote_average": "double",
    "vote_count": "bigint",
}

_COLUMNS = ", ".join(FIELDS)
_METRICS = "popularity, vote_average, vote_count"
_BANDS = """
    CASE WHEN popularity >= 100 THEN 'high' WHEN popularity >= 20 THEN 'medium' ELSE 'low' END
        AS popularity_tier,
    CASE WHEN vote_average >= 7 THEN 'well_rated' WHEN vote_average >= 5 THEN 'average'
         ELSE 'low_rated' END AS rating_bucket"""


def _validation_sql(records: str) -> str:
    typed = ", ".join(
        try_cast_sql(f"json_extract(record, '$.{name}')", sql_type) + f" AS {name}"
        for name, sql_type in FIELDS.items()
    )
    bad_values = ", ".join(
        f"""CASE WHEN json_type(record, '$.{name}') <> 'NULL' AND {name} IS NULL
                 THEN ['{name}', 'bad_value'] END""" for name in FIELDS
    )
    return f"""
        SELECT *, len(errors) = 0 AS valid FROM (
            SELECT *, CASE WHEN record IS NULL THEN [['$', 'not_object']] ELSE list_filter([
                CASE WHEN coalesce(json_type(record, '$.id'), 'NULL') = 'NULL'
                     THEN ['id', 'missing'] END,
                {bad_values}], lambda error: error IS NOT NULL) END AS errors
            FROM (SELECT *, {typed}
                  FROM (SELECT *, {json_object_or_null_sql("raw_json")} AS record FROM {records})))"""


def _silver_sql(records: str) -> str:
    return f"""
        WITH validated AS ({_validation_sql(records)})
        SELECT * REPLACE (coalesce(title, 'Unknown Title') AS title,
                          coalesce(popularity, 0) AS popularity)
        FROM (SELECT run_date, {_COLUMNS} FROM validated
              WHERE valid AND run_date IN (SELECT run_date FROM validated GROUP BY run_date
                                           HAVING 20 * count_if(NOT valid) <= count(*))
              QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY record_id) = 1)
        WHERE release_date IS NOT NULL"""


def upsert_sql(snapshots: str) -> str:
    return f"""
        WITH versions AS (
            SELECT id, DATE '0001-01-01' AS run_date, title, release_date, {_METRICS}
            FROM movie_gold
            UNION ALL SELECT id, run_date, title, release_date, {_METRICS} FROM {snapshots})
        SELECT id, first_value(title) OVER by_day AS title,
               first_value(release_date) OVER by_day AS release_date, {_METRICS}
        FROM versions WINDOW by_day AS (PARTITION BY id ORDER BY run_date)
        QUALIFY lead(run_date) OVER by_day IS NULL"""


_PAGE_OUTCOMES = f"""
    WITH attempts AS (
        SELECT *, CASE WHEN http_status = 200 THEN {json_object_or_null_sql("body_text")} END AS body,
               row_number() OVER (PARTITION BY run_date, page_no ORDER BY response_id) AS attempt
        FROM movie_pages QUALIFY attempt <= 3),
    used AS (
        SELECT * FROM attempts
        QUALIFY attempt <= coalesce(min(attempt) FILTER (body IS NOT NULL OR http_status = 401)
                                    OVER (PARTITION BY run_date, page_no), 3))
    SELECT run_date, page_no,
           CASE WHEN body IS NOT NULL THEN 'supplied'
                WHEN attempt = 3 AND http_status NOT IN (200, 401, 429, 500, 502, 503, 504)
                THEN 'skipped' ELSE 'failed' END AS outcome,
           CAST(attempt AS INTEGER) AS attempts_used, http_status AS last_status,
           CAST(coalesce(json_array_length(body, '$.results'), 0) AS INTEGER) AS record_count,
           CAST(sum(CASE WHEN attempt < 3 AND http_status IN (429, 500, 502, 503, 504)
                         THEN coalesce(retry_after, attempt) ELSE 0 END) OVER page AS BIGINT)
               AS wait_seconds,
           body
    FROM used WINDOW page AS (PARTITION BY run_date, page_no)
    QUALIFY attempt = max(attempt) OVER page"""

_ELEMENTS = """
    CAST(generate_subscripts(json_extract(body, '$.results[*]'), 1) - 1 AS INTEGER) AS item_no,
    CAST(unnest(json_extract(body, '$.results[*]')) AS VARCHAR) AS raw_json"""

MOVIE_FETCH_OUTCOMES = f"SELECT * EXCLUDE (body) FROM ({_PAGE_OUTCOMES})"

# In these three, raw_json equals the job's in value but not in layout.
PAGE_FLATTEN = f"""
    SELECT response_id, {_ELEMENTS}
    FROM (SELECT *, {json_object_or_null_sql("body_text")} AS body FROM movie_pages)
    WHERE http_status = 200"""

UNION_BATCHES = f"""
    SELECT run_date,
           row_number() OVER (PARTITION BY run_date ORDER BY page_no, item_no) AS record_no,
           raw_json
    FROM (SELECT run_date, page_no, {_ELEMENTS} FROM ({_PAGE_OUTCOMES}))"""

MOVIE_BRONZE_INGEST = f"""
    WITH pages AS ({_PAGE_OUTCOMES})
    SELECT run_date, page_no, item_no,
           {try_cast_sql("json_extract(raw_json, '$.title')", "string")} AS title, raw_json
    FROM (SELECT run_date, page_no, {_ELEMENTS} FROM pages
          WHERE run_date NOT IN (SELECT run_date FROM pages WHERE outcome = 'failed'))"""

MOVIE_VALIDATE = f"""
    SELECT record_id, run_date, {_COLUMNS} FROM ({_validation_sql("movie_bronze")}) WHERE valid"""

MOVIE_QUARANTINE = f"""
    SELECT record_id, error[1] AS field_name, run_date, error[2] AS error_code, raw_json
    FROM (SELECT *, unnest(errors) AS error FROM ({_validation_sql("movie_bronze")}))"""

MOVIE_RUN_GATE = f"""
    SELECT run_date, count(*) AS total_records, count(*) FILTER (valid) AS valid_records,
           count(*) FILTER (NOT valid) AS invalid_records,
           invalid_records / total_records AS invalid_ratio,
           20 * invalid_records <= total_records AS passed,
           count(*) FILTER (valid AND copy_no > 1) AS repeats_dropped,
           count(*) FILTER (valid AND copy_no = 1 AND release_date IS NULL) AS undated_dropped,
           count(*) FILTER (valid AND copy_no = 1 AND release_date IS NOT NULL) AS cleaned
    FROM (SELECT *,
                 row_number() OVER (PARTITION BY run_date, valid, id ORDER BY record_id) AS copy_no
          FROM ({_validation_sql("movie_bronze")}))
    GROUP BY run_date"""

MOVIE_SILVER_CLEAN = _silver_sql("movie_bronze")

MOVIE_DEDUP_LOSSES = f"""
    SELECT run_date, id, count(*) AS copies, min(record_id) AS first_record_id,
           min(record_id) FILTER (release_date IS NOT NULL) AS dated_record_id,
           arg_min(release_date, record_id) AS release_date
    FROM ({MOVIE_VALIDATE}) GROUP BY run_date, id HAVING dated_record_id <> first_record_id"""

SNAPSHOTS_BY_DAY = """
    SELECT * REPLACE (DATE '1970-01-01' + CAST(floor(
        sign(release_date) * ((abs(release_date) + 500000000) // 1000000000) / 86400) AS INTEGER)
        AS release_date)
    FROM movie_snapshots"""

MOVIE_GOLD_UPSERT = upsert_sql(f"({SNAPSHOTS_BY_DAY})")

MOVIE_GOLD_CHANGES = f"""
    WITH versions AS (
        SELECT id, DATE '0001-01-01' AS run_date, {_METRICS} FROM movie_gold
        UNION ALL SELECT id, run_date, {_METRICS} FROM movie_snapshots)
    SELECT n.run_date, n.id, CASE WHEN o.id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
           o.popularity AS old_popularity, n.popularity AS new_popularity,
           o.vote_average AS old_vote_average, n.vote_average AS new_vote_average,
           o.vote_count AS old_vote_count, n.vote_count AS new_vote_count
    FROM movie_snapshots n ASOF LEFT JOIN versions o ON n.id = o.id AND n.run_date > o.run_date
    WHERE o.popularity IS DISTINCT FROM n.popularity
       OR o.vote_average IS DISTINCT FROM n.vote_average
       OR o.vote_count IS DISTINCT FROM n.vote_count"""

MOVIE_GOLD_DRIFT = f"""
    SELECT id, s.run_date AS last_seen, g.title AS gold_title, s.title AS latest_title,
           g.release_date AS gold_release_date, s.release_date AS latest_release_date
    FROM ({MOVIE_GOLD_UPSERT}) g
    JOIN ({SNAPSHOTS_BY_DAY} QUALIFY run_date = max(run_date) OVER (PARTITION BY id)) s USING (id)
    WHERE g.title IS DISTINCT FROM s.title OR g.release_date IS DISTINCT FROM s.release_date"""

SILVER_OF_PAGES = f"""
    WITH bronze AS (SELECT run_date, [page_no, item_no] AS record_id, raw_json
                    FROM ({MOVIE_BRONZE_INGEST}))
    FROM ({_silver_sql("bronze")})"""

MOVIE_MEDALLION_RUN = f"""
    WITH silver AS ({SILVER_OF_PAGES}),
    facts AS (SELECT id, {_BANDS} FROM silver WHERE run_date = (SELECT max(run_date) FROM silver))
    SELECT * FROM ({upsert_sql("silver")}) LEFT JOIN facts USING (id)"""

MOVIE_BACKFILL_RESTART = f"""
    WITH versions AS (
        SELECT run_date, vote_count, lag(run_date) OVER by_day AS came_after,
               lead(run_date, 1, DATE '9999-12-31') OVER by_day AS replaced_on
        FROM ({MOVIE_SILVER_CLEAN}) WINDOW by_day AS (PARTITION BY id ORDER BY run_date))
    SELECT r.run_date, CASE WHEN r.passed THEN 'loaded' ELSE 'rejected' END AS outcome,
           count(*) FILTER (v.run_date = r.run_date AND came_after IS NULL) AS inserted,
           count(*) FILTER (v.run_date = r.run_date AND came_after IS NOT NULL) AS updated,
           count(v.run_date) AS gold_rows,
           CAST(coalesce(sum(vote_count), 0) AS BIGINT) AS gold_votes
    FROM ({MOVIE_RUN_GATE}) r
    LEFT JOIN versions v ON v.run_date <= r.run_date AND r.run_date < v.replaced_on
    GROUP BY r.run_date, r.passed"""

STAGE_MOVIES = rf"""
    SELECT id, title, original_title, original_language, overview, day AS release_date,
           strftime(day, '%Y-%m') AS yr_mo, {_METRICS}, adult, video, poster_path, backdrop_path,
           genre_ids
    FROM (SELECT *, CASE WHEN regexp_full_match(release_date, '\d\d\d\d-\d\d?-\d\d?')
                          AND release_date NOT LIKE '0000%'
                         THEN TRY_CAST(release_date AS DATE) END AS day
          FROM movie_source)"""

MOVIE_ENRICHED_MODEL = f"""
    SELECT *, {_BANDS}, year(release_date) || '/' || (month(release_date) - 1) AS yr_mos_release
    FROM ({STAGE_MOVIES}) WHERE id IS NOT NULL"""

MOVIE_FACT_MART = f"""
    SELECT id, title, original_title, original_language, release_date, popularity, popularity_tier,
           vote_average, rating_bucket, vote_count, adult, video, poster_path, backdrop_path,
           genre_ids
    FROM ({MOVIE_ENRICHED_MODEL})"""

_MONTHLY_MART = f"""
    SELECT DISTINCT id, title, original_title, original_language, yr_mos_release, popularity,
           popularity_tier, vote_average, rating_bucket, vote_count, adult, video, poster_path,
           backdrop_path, yr_mo
    FROM ({MOVIE_ENRICHED_MODEL})"""

MOVIE_LANGUAGE_MART = f"SELECT * EXCLUDE (yr_mo) FROM ({_MONTHLY_MART})"

MOVIE_MART_INCREMENTAL = f"""
    SELECT coalesce(mart.yr_mo, 'undated') AS yr_mo, count(*) AS mart_rows,
           count(DISTINCT id) AS movies,
           CASE WHEN mart.yr_mo >= '2019-01' THEN 2 ELSE 1 END AS load_no
    FROM ({_MONTHLY_MART}) mart GROUP BY mart.yr_mo"""

_MODELS = {
    "source": "SELECT * FROM movie_source",
    "staging": STAGE_MOVIES,
    "enriched": MOVIE_ENRICHED_MODEL,
    "facts": MOVIE_FACT_MART,
    "language": MOVIE_LANGUAGE_MART,
}
# The accepted values of each listed column.
_LISTED = {
    (
        "staging",
        "original_language",
    ): "en fr es de ja ko zh it pt ru hi tr ar th sv nl pl da fi no",
    ("enriched", "popularity_tier"): "high medium low",
    ("enriched", "rating_bucket"): "well_rated average low_rated",
}
_CHECKS = [
    *((model, "id", "not_null", "id IS NULL") for model in _MODELS),
    *((model, "id", "unique", "id IS NOT NULL AND count(*) > 1") for model in _MODELS),
    *(
        (model, column, "not_null", f"{column} IS NULL")
        for model in ("source", "staging")
        for column in ("title", "popularity")
    ),
    *(
        (model, column, "accepted_values", f"{column} NOT IN {tuple(values.split())}")
        for (model, column), values in _LISTED.items()
    ),
]
_FAILING_VALUES = " UNION ALL ".join(
    f"""SELECT '{model}' AS model_name, '{column}' AS column_name, '{check}' AS check_name,
               CAST({column} AS VARCHAR) AS failing_value, count(*) AS row_count
        FROM ({_MODELS[model]}) GROUP BY {column} HAVING {failing}"""
    for model, column, check, failing in _CHECKS
)

MOVIE_CHECK_REPORT = f"""
    SELECT model_name, column_name, check_name,
           CASE WHEN column_name = 'original_language' THEN 'warn' ELSE 'error' END AS severity,
           CAST(CASE WHEN check_name = 'not_null' THEN coalesce(sum(row_count), 0)
                     ELSE count(row_count) END AS BIGINT) AS failures,
           CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END
               AS verdict
    FROM (VALUES {", ".join(str(check[:3]) for check in _CHECKS)})
        declared (model_name, column_name, check_name)
    LEFT JOIN ({_FAILING_VALUES}) USING (model_name, column_name, check_name)
    GROUP BY model_name, column_name, check_name"""

MOVIE_CHECK_FAILURES = f"""
    SELECT check_name, column_name, failing_value, row_count
    FROM ({_FAILING_VALUES}) WHERE model_name = 'staging'"""

CHECK_NOT_NULL, CHECK_UNIQUE, CHECK_ACCEPTED_VALUES = (
    f"SELECT * EXCLUDE (check_name) FROM ({_FAILING_VALUES}) WHERE check_name = '{check}'"
    for check in ("not_null", "unique", "accepted_values")
)

DISCOVER_FILTER = (
    "SELECT * FROM movie_source WHERE adult IS NOT TRUE AND video IS NOT TRUE"
)

MOVIE_DISCOVER_TOP = f"""
    SELECT id, CAST(place // 20 + 1 AS INTEGER) AS page_no, CAST(place % 20 AS INTEGER) AS item_no,
           best AS popularity
    FROM (SELECT id, max(popularity) AS best,
                 row_number() OVER (ORDER BY best DESC NULLS LAST, id) - 1 AS place
          FROM ({DISCOVER_FILTER}) WHERE id IS NOT NULL GROUP BY id)
    WHERE place < 60"""

MOVIE_TOP_PER_LANGUAGE = """
    SELECT original_language,
           CAST(row_number() OVER (PARTITION BY original_language ORDER BY popularity DESC, id)
                AS INTEGER) AS place,
           id, title, popularity
    FROM (SELECT * FROM movie_source WHERE id IS NOT NULL AND popularity IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY original_language, id
                                     ORDER BY popularity DESC, title NULLS LAST) = 1)
    QUALIFY place <= 10"""

MOVIE_LANGUAGE_SUMMARY = """
    SELECT original_language, count(*) AS fact_rows, count(DISTINCT id) AS movies,
           count(*) FILTER (popularity >= 100) AS high_tier,
           count(*) FILTER (vote_average >= 7) AS well_rated, avg(popularity) AS mean_popularity,
           CAST(coalesce(sum(vote_count) FILTER (rated), 0) AS BIGINT) AS votes,
           sum(vote_count * vote_average) FILTER (rated) / votes AS weighted_rating
    FROM (SELECT *, vote_average IS NOT NULL AND vote_count > 0 AS rated FROM movie_source)
    WHERE id IS NOT NULL GROUP BY original_language"""

MOVIE_GENRE_SUMMARY = f"""
    SELECT genre_id, CAST(year(release_date) // 10 * 10 AS INTEGER) AS decade,
           count(*) AS fact_rows, count(DISTINCT id) AS movies,
           count(*) FILTER (rating_bucket = 'well_rated') / count(*) AS well_rated_share,
           median(popularity) AS median_popularity
    FROM (SELECT *, unnest(CASE WHEN list_count(genre_ids) > 0 THEN list_distinct(genre_ids)
                                ELSE [NULL] END) AS genre_id
          FROM ({MOVIE_FACT_MART}))
    GROUP BY genre_id, decade"""

MOVIE_RELEASE_CUBE = f"""
    SELECT CAST(grouping(release_year, original_language, popularity_tier, rating_bucket)
                AS INTEGER) AS rolled_up,
           release_year, original_language, popularity_tier, rating_bucket, count(*) AS fact_rows,
           count(DISTINCT id) AS movies, CAST(coalesce(sum(vote_count), 0) AS BIGINT) AS votes
    FROM (SELECT *, CAST(year(release_date) AS INTEGER) AS release_year FROM ({MOVIE_FACT_MART}))
    GROUP BY CUBE (release_year, original_language, popularity_tier, rating_bucket)
    HAVING fact_rows > 0"""

MOVIE_TIER_HISTORY = f"""
    SELECT id, min(run_date) AS valid_from,
           lead(min(run_date)) OVER (PARTITION BY id ORDER BY min(run_date)) AS valid_to,
           popularity_tier, rating_bucket, count(*) AS snapshots
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_date)
                  - row_number() OVER (PARTITION BY id, popularity_tier, rating_bucket
                                       ORDER BY run_date) AS stretch
          FROM (SELECT id, run_date, {_BANDS} FROM movie_snapshots))
    GROUP BY id, popularity_tier, rating_bucket, stretch"""

MOVIE_SNAPSHOT_CHURN = """
    WITH runs AS (
        SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date,
               lag(count(*), 1, 0) OVER (ORDER BY run_date) AS previous_size
        FROM movie_snapshots GROUP BY run_date),
    seen AS (SELECT *, min(run_date) OVER (PARTITION BY id) AS first_date FROM movie_snapshots)
    SELECT s.run_date, count(*) AS movies, count(*) FILTER (s.run_date = first_date) AS first_seen,
           count(p.id) AS stayed, movies - first_seen - stayed AS returned,
           previous_size - stayed AS dropped,
           count(p.id) FILTER (s.popularity <> p.popularity
                               OR s.vote_average IS DISTINCT FROM p.vote_average
                               OR s.vote_count IS DISTINCT FROM p.vote_count) AS metrics_changed
    FROM seen s JOIN runs r ON s.run_date = r.run_date
    LEFT JOIN movie_snapshots p ON p.id = s.id AND p.run_date = r.previous_date
    GROUP BY s.run_date, previous_size"""

MOVIE_TRENDING = """
    SELECT s.run_date,
           CAST(row_number() OVER (PARTITION BY s.run_date
                                   ORDER BY s.popularity - y.popularity DESC, s.id) AS INTEGER)
               AS place,
           s.id, s.title, s.popularity, s.popularity - y.popularity AS gain,
           (SELECT avg(w.popularity) FROM movie_snapshots w
            WHERE w.id = s.id AND s.run_date - w.run_date BETWEEN 1 AND 7) AS week_mean
    FROM movie_snapshots s JOIN movie_snapshots y ON y.id = s.id AND y.run_date = s.run_date - 1
    WHERE s.popularity > y.popularity QUALIFY place <= 20"""

MOVIE_POPULARITY_FORECAST = """
    WITH points AS (
        SELECT *, max(run_date) OVER () + 1 AS forecast_date FROM movie_snapshots
        QUALIFY popularity > 0)
    SELECT id, count(*) AS snapshots,
           exp(regr_slope(ln(popularity), run_date - forecast_date)) AS daily_growth, forecast_date,
           exp(regr_intercept(ln(popularity), run_date - forecast_date)) AS forecast_popularity
    FROM points GROUP BY id, forecast_date HAVING snapshots >= 3"""

FILL_DEFAULTS = f"""
    SELECT * REPLACE (coalesce(title, 'Unknown Title') AS title,
                      coalesce(popularity, 0) AS popularity)
    FROM ({MOVIE_VALIDATE})"""

DEDUP_KEEP_FIRST = f"""
    SELECT * EXCLUDE (record_id) FROM ({MOVIE_VALIDATE})
    QUALIFY record_id = min(record_id) OVER (PARTITION BY run_date, id)"""

DROP_MISSING = f"SELECT * FROM ({MOVIE_VALIDATE}) WHERE release_date IS NOT NULL"
EXTERNAL_PARQUET_SCAN = "SELECT * FROM movie_snapshots"
EPOCH_NANOS_TO_DATE = f"SELECT id, run_date, release_date FROM ({SNAPSHOTS_BY_DAY})"
SAFE_PARSE_DATE = f"SELECT id, release_date FROM ({STAGE_MOVIES})"
COERCE_DATETIME = (
    f"SELECT id, CAST(release_date AS TIMESTAMP) AS released_at FROM ({STAGE_MOVIES})"
)
YEAR_MONTH_LABEL = f"SELECT id, yr_mo FROM ({STAGE_MOVIES})"
NUMERIC_CASTS = f"SELECT id, {_METRICS} FROM movie_source"
POPULARITY_TIER = f"SELECT id, popularity, popularity_tier FROM ({MOVIE_FACT_MART})"
RATING_BUCKET = f"SELECT id, vote_average, rating_bucket FROM ({MOVIE_FACT_MART})"
YEARS_MONTHS = f"SELECT id, release_date, yr_mos_release FROM ({MOVIE_ENRICHED_MODEL})"
MOVIE_FACTS = MOVIE_FACT_MART
