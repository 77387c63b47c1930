"""Approximate queries using HyperLogLog sketches, quantile sketches and Bloom filters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    when,
)

from feedweir.functions.dates import utc_date
from feedweir.functions.text import blank_to_null
from feedweir.operators.bloom import build_bloom_filter, probe_bloom_filter
from feedweir.plans.listings.schema import (
    ADDRESS,
    PHONE,
    is_priced,
    read_homes,
    read_notes,
)
from feedweir.plans.listings.sync import is_opted_out
from feedweir.storage.scratch import new_scratch_path
from feedweir.storage.snapshots import write_snapshot

# 2**14 registers keep the standard error of a distinct count under 1%, in at most 16 KB.
HLL_PRECISION = 14
# The relative rank error of a price quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PRICE_PERCENTILES = (10, 50, 90, 99)

_REACH_COLUMNS = {"agents": PHONE, "addresses": ADDRESS}


def build_daily_reach_summaries(homes: DataFrame) -> DataFrame:
    """Compute a row count and mergeable HLL sketches of agents and addresses per ingestion date."""
    timestamped_homes = homes.filter(isnotnull("ingestion_ts"))
    return timestamped_homes.groupBy(
        utc_date("ingestion_ts").alias("ingestion_date")
    ).agg(
        count("*").alias("stored_rows"),
        *(
            hll_sketch_agg(blank_to_null(column), HLL_PRECISION).alias(name)
            for name, column in _REACH_COLUMNS.items()
        ),
    )


def _estimate_union_cardinality(sketch: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def estimate_reach_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``agents`` and ``addresses`` in an inclusive date range from the sketches."""
    summaries_in_range = summaries.filter(
        col("ingestion_date").between(start_date, end_date)
    )
    return summaries_in_range.agg(
        *(_estimate_union_cardinality(name).alias(name) for name in _REACH_COLUMNS)
    )


def approx_agent_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate daily and trailing 7-day distinct agents and addresses."""
    summaries = build_daily_reach_summaries(read_homes(spark, data_dir))
    stored_summaries = write_snapshot(summaries, new_scratch_path(spark, "daily-reach"))
    rolling_windows = stored_summaries.withColumn(
        "age", explode(sequence(lit(0), lit(6)))
    )

    def get_last_day_value(name: str) -> Column:
        return when(col("age") == 0, col(name))

    reach = rolling_windows.groupBy(
        date_add("ingestion_date", "age").alias("ingestion_date")
    ).agg(
        F.max(get_last_day_value("stored_rows")).alias("stored_rows"),
        *(
            _estimate_union_cardinality(get_last_day_value(name)).alias(f"day_{name}")
            for name in _REACH_COLUMNS
        ),
        *(
            _estimate_union_cardinality(name).alias(f"week_{name}")
            for name in _REACH_COLUMNS
        ),
    )
    return reach.filter(isnotnull("stored_rows"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per postal code. Each estimate is a price observed in that group."""
    probabilities = [percentile / 100 for percentile in PRICE_PERCENTILES]
    by_postal_code = (
        read_homes(spark, data_dir).filter(is_priced()).groupBy("postal_code")
    )
    quantiles = by_postal_code.agg(
        count("*").alias("priced_rows"),
        percentile_approx("list_price", probabilities, QUANTILE_ACCURACY).alias(
            "prices"
        ),
    )
    percentile_columns = (
        get("prices", i).alias(f"p{percentile}")
        for i, percentile in enumerate(PRICE_PERCENTILES)
    )
    return quantiles.select("postal_code", "priced_rows", *percentile_columns)


def approx_optout_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a do-not-call Bloom filter and screen every stored phone using only that filter."""
    bloom_filter = build_bloom_filter(
        read_notes(spark, data_dir).filter(is_opted_out()), PHONE
    )
    stored_filter = write_snapshot(bloom_filter, new_scratch_path(spark, "do-not-call"))
    homes_with_phone = read_homes(spark, data_dir).filter(isnotnull(PHONE))
    phone_counts = homes_with_phone.groupBy(PHONE).agg(count("*").alias("stored_rows"))
    return probe_bloom_filter(phone_counts, PHONE, stored_filter, "maybe_opted_out")
