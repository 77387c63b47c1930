"""Feed health reports: rejection reasons, schema drift and errors logged near failed requests."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from feedweir.functions.dates import to_micros, utc_date
from feedweir.functions.variants import json_type
from feedweir.operators.ordered import scan_keys
from feedweir.operators.parsing import with_parsed_json
from feedweir.operators.validation import (
    ERRORS,
    WHOLE_RECORD,
    RecordSchema,
    error_entry,
)
from feedweir.plans.listings.schema import LISTING
from feedweir.plans.listings.validation import read_validated_listings
from feedweir.plans.logs.decode import (
    ERROR,
    read_decoded_messages,
    read_distinct_events,
    is_accepted,
)
from feedweir.plans.movies.schema import MOVIE
from feedweir.plans.movies.silver import read_validated_movies
from feedweir.sources.responses import OK
from feedweir.sources.tables import read_for_parsing, read_table


def _union_feeds(**feed_dfs: DataFrame) -> DataFrame:
    tagged_dfs = (
        df.select(lit(feed).alias("feed"), "*") for feed, df in feed_dfs.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected record count and rejection rate per feed, field and error code."""
    log_error = when(~is_accepted(), array(error_entry(WHOLE_RECORD, col("reason"))))
    messages = (
        read_decoded_messages(spark, data_dir).select("queue_id", "reason").distinct()
    )
    records = _union_feeds(
        movies=read_validated_movies(spark, data_dir).select("record_id", ERRORS),
        listings=read_validated_listings(spark, data_dir).select("record_id", ERRORS),
        logs=messages.select(
            col("queue_id").alias("record_id"), log_error.alias(ERRORS)
        ),
    )
    # Append a null error to every record, so the same aggregation also yields each feed's total.
    entries = array_append(coalesce(ERRORS, array()), lit(None))
    counts = (
        records.select("feed", "record_id", inline(entries))
        .groupBy("feed", "field_name", "error_code")
        .agg(count("*").alias("rejected"), F.min("record_id").alias("first_id"))
    )
    share = col("rejected") / F.max("rejected").over(Window.partitionBy("feed"))
    return counts.select(
        "feed",
        "field_name",
        "error_code",
        "rejected",
        share.alias("rejected_share"),
        "first_id",
    ).filter(isnotnull("error_code"))


def profile_json_keys(
    records: DataFrame, day: Column, schema: RecordSchema
) -> DataFrame:
    """Return the count and date range of each top-level key and JSON type in ``raw_json``."""
    parsed = with_parsed_json(
        records, "members", col("raw_json"), "map<string, variant>"
    )
    members = parsed.select(
        day.alias("day"), explode("members").alias("json_key", "value")
    )
    return members.groupBy("json_key", json_type(col("value")).alias("json_type")).agg(
        count("*").alias("record_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        col("json_key").isin(schema.keys).alias("in_schema"),
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and types observed in each feed, including those validation ignores."""
    movies = read_for_parsing(spark, data_dir, "movie_bronze")
    listings = read_for_parsing(spark, data_dir, "listing_feed")
    return _union_feeds(
        movies=profile_json_keys(movies, col("run_date"), MOVIE),
        listings=profile_json_keys(listings, utc_date("modification_ts"), LISTING),
    )


def fetch_failure_context(
    spark: SparkSession, data_dir: str, window: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Summarize the errors logged within ``window`` before and after each failed feed request.

    Many errors suggest an outage, and none suggests an isolated failure. To avoid a range join,
    requests and errors are unioned into one timeline, and the running error count is read at three
    markers: the window start, the request time and the window end.
    """
    columns = ("response_id", "requested_at", "http_status")
    failed_requests = _union_feeds(
        movies=read_table(spark, data_dir, "movie_pages").select(*columns),
        listings=read_table(spark, data_dir, "listing_pages").select(*columns),
    ).filter(~col("http_status").eqNullSafe(OK))

    # Markers with the same timestamp sort in this order, which makes both window bounds inclusive.
    start, request, error, end = range(4)
    time = col("time")
    marker = col("mark")
    request_time = unix_micros("requested_at")
    offset = (
        when(marker == start, -to_micros(window))
        .when(marker == end, to_micros(window))
        .otherwise(0)
    )
    markers = failed_requests.withColumn("mark", explode(lit([start, request, end])))
    errors = (
        read_distinct_events(spark, data_dir, ERROR)
        .groupBy(unix_micros("event_ts").alias("time"))
        .agg(count("*").alias("errors"), lit(error).alias("mark"))
    )
    error_time = when(marker == error, time)
    timeline = scan_keys(
        markers.withColumn("time", request_time + offset).unionByName(
            errors, allowMissingColumns=True
        ),
        [],
        ["time", "mark", "feed", "response_id"],
        previous={"earlier": error_time},
        following={"later": error_time},
        running_sum={"so_far": zeroifnull("errors")},
    )

    def value_at(marker_type: int, column: str) -> Column:
        return F.max(when(marker == marker_type, col(column)))

    def to_candidate(error_micros: Column) -> Column:
        distance = F.abs(error_micros - request_time)
        return when(distance <= to_micros(window), array(distance, error_micros))

    nearest = least(
        to_candidate(value_at(request, "earlier")),
        to_candidate(value_at(request, "later")),
    )[1]
    per_request = timeline.filter(marker != error).groupBy("feed", *columns)
    return per_request.agg(
        (value_at(request, "so_far") - value_at(start, "so_far")).alias(
            "errors_before"
        ),
        (value_at(end, "so_far") - value_at(request, "so_far")).alias("errors_after"),
        timestamp_micros(nearest).alias("nearest_error_ts"),
    )
