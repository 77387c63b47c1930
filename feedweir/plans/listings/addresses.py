"""Reports on exact address matching errors: collisions, spelling variants and typos in notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from feedweir.functions.text import (
    address_key,
    blank_to_null,
    has_text,
    house_number,
    postal_area,
)
from feedweir.operators.fuzzy import find_closest_match
from feedweir.operators.skew import Lookup, join_lookups
from feedweir.plans.listings.market import get_current_homes
from feedweir.plans.listings.schema import (
    ADDRESS,
    HOME_ORDER,
    LISTING_KEY,
    PHONE,
    has_listing_key,
    read_homes,
    read_notes,
)
from feedweir.storage.scratch import truncate_lineage


def address_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by homes in different locations. The call list shows only one home."""
    has_location = has_text("city") & has_text("postal_code")
    location = when(has_location, struct("city", postal_area("postal_code")))
    address_stats = (
        read_homes(spark, data_dir)
        .groupBy(ADDRESS)
        .agg(
            max_by("home_id", struct(*HOME_ORDER)).alias("kept_home_id"),
            count_distinct(location).alias("places"),
            count("*").alias("stored_rows"),
            count_distinct(blank_to_null(PHONE)).alias("agents"),
        )
    )
    collisions = address_stats.filter(col("places") > 1)
    return collisions.select("kept_home_id", ADDRESS, "places", "stored_rows", "agents")


def address_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find homes duplicated in the call list under different spellings of the same address."""
    homes = get_current_homes(read_homes(spark, data_dir))
    normalized = homes.withColumn("address_key", address_key(ADDRESS))
    keyed_homes = truncate_lineage(normalized.filter(has_text("address_key")))
    groups = keyed_homes.groupBy("address_key").agg(
        count("*").alias("spellings"),
        max_by("home_id", struct(*HOME_ORDER)).alias("keep_home_id"),
    )
    duplicates = Lookup(groups.filter(col("spellings") > 1), ["address_key"])
    members = join_lookups(keyed_homes, ["home_id"], shared=duplicates).filter(
        isnotnull("shared")
    )
    return members.select("home_id", ADDRESS, "address_key", "shared.*")


def orphan_note_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes that match no listing and suggest an address by fuzzy matching.

    The suggestion is the agent's closest address with the same house number, within an edit
    distance of two.
    """
    note_keys = read_notes(spark, data_dir).select(
        *LISTING_KEY, lit(False).alias("listed")
    )
    listing_keys = read_homes(spark, data_dir).select(
        *LISTING_KEY, lit(True).alias("listed")
    )
    keys = truncate_lineage(
        note_keys.union(listing_keys)
        .filter(has_listing_key())
        .groupBy(*LISTING_KEY)
        .agg(F.max("listed").alias("listed"), count("*").alias("note_rows"))
        .withColumn("house_number", house_number(ADDRESS))
    )
    orphans = keys.filter(~col("listed"))
    matches = find_closest_match(
        orphans, keys.filter("listed"), [PHONE, "house_number"], ADDRESS
    )
    return orphans.join(matches, list(LISTING_KEY), "left").select(
        *LISTING_KEY,
        "note_rows",
        col("nearest").alias("suggested_address"),
        col("distance").alias("edit_distance"),
    )
