"""Listing market analytics: prices, office market share and status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    grouping_id,
    isnotnull,
    lit,
)

from feedweir.functions.text import has_text, postal_area
from feedweir.operators.ordered import KeyOrder, apply_in_key_order, stretches
from feedweir.operators.quantiles import Histogram
from feedweir.operators.ranking import top_per_key
from feedweir.plans.listings.call_list import get_latest_per_address
from feedweir.plans.listings.schema import (
    ADDRESS,
    LISTING_KEY,
    has_listing_key,
    is_priced,
    read_homes,
)
from feedweir.sources.tables import read_table

PLACE_LEVELS = ("county_or_parish", "city", "postal_code")


def get_current_homes(homes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row for each non-blank address."""
    return get_latest_per_address(homes.filter(has_text(ADDRESS)), *columns)


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's list price changes between consecutive ingestions."""
    order_by = ["ingestion_ts", "home_id"]
    old_price = col("old_price")
    new_price = col("new_price")
    prices = (
        read_homes(spark, data_dir)
        .filter(has_listing_key() & is_priced() & isnotnull("ingestion_ts"))
        .select(*LISTING_KEY, *order_by, col("list_price").alias("new_price"))
    )

    def detect_price_changes(df: DataFrame, key_order: KeyOrder) -> DataFrame:
        changes = key_order.scan(df, previous={"old_price": new_price}).filter(
            old_price != new_price
        )
        return key_order.scan(changes, running_sum={"change_no": lit(1)})

    return apply_in_key_order(
        prices, LISTING_KEY, order_by, detect_price_changes
    ).select(
        "home_id",
        *LISTING_KEY,
        "ingestion_ts",
        "old_price",
        "new_price",
        ((new_price - old_price) / old_price).alias("change_ratio"),
        col("change_no").cast("int"),
    )


def listing_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval a listing spent in one status, along with the next status."""
    order_by = ["modification_ts", "record_id"]
    feed = read_table(spark, data_dir, "listing_feed")
    versions = feed.select("listing_key", "standard_status", *order_by).dropna()
    return stretches(versions, ["listing_key"], order_by, ["standard_status"]).select(
        "listing_key",
        col("stretch_no").cast("int").alias("spell_no"),
        "standard_status",
        col("modification_ts").alias("started_at"),
        col("next_row.modification_ts").alias("ended_at"),
        col("next_row.standard_status").alias("next_status"),
        col("stretch_rows").alias("versions"),
    )


def market_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current list prices by county, city and postal code, with subtotals and exact medians.

    ``depth`` is the number of location columns in the row's grouping set.
    """
    homes = get_current_homes(read_homes(spark, data_dir), *PLACE_LEVELS, "list_price")
    grouping_sets = [
        [*PLACE_LEVELS[:depth], "list_price"] for depth in range(len(PLACE_LEVELS) + 1)
    ]
    depth = (len(PLACE_LEVELS) - bit_count(grouping_id())).alias("depth")
    counts = (
        homes.filter(is_priced())
        .groupingSets(grouping_sets, *PLACE_LEVELS, "list_price")
        .agg(depth, count("*").alias("homes"))
    )
    histogram = Histogram(counts, ["depth", *PLACE_LEVELS], "list_price", "homes")
    total_price = F.sum(col("list_price") * col("homes"))
    return histogram.groups().agg(
        F.sum("homes").alias("homes"),
        total_price.alias("total_price"),
        (total_price / F.sum("homes")).alias("mean_price"),
        histogram.median().alias("median_price"),
    )


def office_market_share(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top offices by current home count in each postal area, with their market share."""
    office_counts = (
        get_current_homes(
            read_homes(spark, data_dir), "postal_code", "list_office_name"
        )
        .filter(has_text("postal_code") & has_text("list_office_name"))
        .groupBy(postal_area("postal_code").alias("postal_area"), "list_office_name")
        .agg(count("*").alias("homes"))
    )
    area_totals = office_counts.groupBy("postal_area").agg(
        F.sum("homes").alias("area_homes")
    )
    top_offices = top_per_key(
        office_counts, ["postal_area"], [desc("homes"), "list_office_name"], top_n
    )
    market_share = (col("homes") / col("area_homes")).alias("market_share")
    return top_offices.join(area_totals, "postal_area").select(
        "postal_area", "place", "list_office_name", "homes", market_share
    )
