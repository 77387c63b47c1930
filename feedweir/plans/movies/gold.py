"""Gold layer: every movie ever loaded, with its earliest title and date and its latest metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
    zeroifnull,
)

from feedweir.functions.dates import parse_stored_date
from feedweir.operators.merge import ACTION, source_column, assert_unique_key, upsert
from feedweir.plans.movies.schema import METRICS
from feedweir.sources.tables import SCHEMAS, register_view, read_table, get_table_path
from feedweir.storage.scratch import truncate_lineage, new_scratch_path
from feedweir.storage.table import Commit, KeyedTable

GOLD_SCHEMA = SCHEMAS["movie_gold"]
SILVER_VIEW = "movies_silver"

_DESCRIPTIVE_COLUMNS = ("title", "release_date")


def with_release_day(snapshots: DataFrame) -> DataFrame:
    """Convert ``release_date`` to a date, regardless of the type it was stored as."""
    stored_type = snapshots.schema["release_date"].dataType
    return snapshots.withColumn(
        "release_date", parse_stored_date(col("release_date"), stored_type)
    )


def collapse_snapshots(snapshots: DataFrame, **aggregates: Column) -> DataFrame:
    """Reduce snapshots to one row per movie, equivalent to upserting them into gold in date order.

    The title and date come from ``first_seen`` and the metrics from ``last_seen``, so any number
    of runs needs only one join and arrival order does not matter. Also supports streaming input.
    """
    by_movie = with_release_day(snapshots).groupBy("id")
    return by_movie.agg(
        min_by(struct(*_DESCRIPTIVE_COLUMNS), "run_date").alias("earliest"),
        max_by(struct(*METRICS), "run_date").alias("latest"),
        F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    ).select("id", "earliest.*", "latest.*", "first_seen", "last_seen", *aggregates)


def open_gold(
    spark: SparkSession, path: str, seed_path: str | None = None
) -> KeyedTable:
    """Open the gold table. If absent, create it empty or from the Parquet data at ``seed_path``.

    In addition to its six columns, the table tracks the first and last run that loaded each
    movie. Seeded movies have a null ``first_seen``.
    """
    schema = f"{GOLD_SCHEMA}, first_seen date, last_seen date"
    return KeyedTable(spark, path, ["id"], schema, seed_path)


def read_gold_movies(gold: KeyedTable) -> DataFrame:
    """Read all gold movies without the ``first_seen`` and ``last_seen`` tracking columns."""
    return gold.read().drop("first_seen", "last_seen")


def load_gold(
    gold: KeyedTable, snapshots: DataFrame, label: str | None = None
) -> Commit:
    """Upsert ``snapshots`` in one commit that writes only affected movies and counts the changes.

    Runs may arrive out of order: a late run can update titles and dates, but never overwrites newer
    metrics. Fails if a run contains duplicate movie IDs.
    """
    has_duplicates = count("*") > size(collect_set("run_date"))
    unique_key_check = assert_unique_key(lit(True), has_duplicates, ["id"])
    changes = truncate_lineage(
        collapse_snapshots(
            register_view(snapshots, SILVER_VIEW), sound=unique_key_check
        )
    )
    is_earlier = source_column("first_seen") <= col("first_seen")
    is_later = isnull("last_seen") | (source_column("last_seen") >= col("last_seen"))
    update_conditions = {
        **dict.fromkeys((*_DESCRIPTIVE_COLUMNS, "first_seen"), is_earlier),
        **dict.fromkeys((*METRICS, "last_seen"), is_later),
    }
    # Cast to decimal so that summing the vote counts does not overflow.
    votes = zeroifnull("vote_count").cast("decimal(38, 0)")
    existing = gold.read(among=changes.select("id")).withColumn("votes_before", votes)
    return gold.apply(
        upsert(
            existing,
            changes.withColumn("votes_before", lit(0)),
            ["id"],
            update_conditions,
        ),
        label,
        inserted=count_if(col(ACTION) == "insert"),
        updated=count_if(col(ACTION) == "update"),
        votes_gained=zeroifnull(F.sum(votes - col("votes_before"))).cast("string"),
    )


def movie_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily snapshots into gold, and return the stored table."""
    gold = open_gold(
        spark, new_scratch_path(spark, "gold"), get_table_path(data_dir, "movie_gold")
    )
    load_gold(gold, read_table(spark, data_dir, "movie_snapshots"))
    return read_gold_movies(gold)


def movie_gold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upsert change feed: every insert, and every update that changes a metric."""
    new_metrics = struct(*METRICS)
    old_metrics = col("old")
    # Existing gold holds each movie's version before the first run. At most one row per movie per day.
    versions = read_table(spark, data_dir, "movie_snapshots").select(
        "id", "run_date", *METRICS
    )
    existing = read_table(spark, data_dir, "movie_gold").select("id", *METRICS)
    movie_window = Window.partitionBy("id").orderBy(asc_nulls_first("run_date"))
    changes = (
        versions.unionByName(existing, allowMissingColumns=True)
        .withColumn("old", lag(new_metrics).over(movie_window))
        .filter(isnotnull("run_date") & ~new_metrics.eqNullSafe(old_metrics))
    )
    return changes.select(
        "run_date",
        "id",
        when(old_metrics.isNull(), "insert").otherwise("update").alias("change_type"),
        *(
            version[metric].alias(f"{prefix}_{metric}")
            for metric in METRICS
            for prefix, version in (("old", old_metrics), ("new", new_metrics))
        ),
    )


def movie_gold_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold movies with a stale title or release date, which upserts never refresh."""
    attributes = struct(*_DESCRIPTIVE_COLUMNS)
    collapsed = collapse_snapshots(
        read_table(spark, data_dir, "movie_snapshots"),
        newest=max_by(attributes, "run_date"),
    )
    existing = read_table(spark, data_dir, "movie_gold").select(
        "id", attributes.alias("stored")
    )
    joined = collapsed.join(existing, "id", "left").withColumn(
        "gold", coalesce("stored", attributes)
    )
    return joined.filter(col("gold") != col("newest")).select(
        "id",
        "last_seen",
        col("gold.title").alias("gold_title"),
        col("newest.title").alias("latest_title"),
        col("gold.release_date").alias("gold_release_date"),
        col("newest.release_date").alias("latest_release_date"),
    )
