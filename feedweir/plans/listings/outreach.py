"""Agent outreach reports: call queue, outreach funnel and opt-outs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from feedweir.functions.text import has_text, phone_digits
from feedweir.operators.ranking import last_per_key, top_per_key
from feedweir.operators.skew import Lookup, join_lookups
from feedweir.plans.listings.call_list import get_latest_per_address
from feedweir.plans.listings.notes import get_latest_notes
from feedweir.plans.listings.schema import (
    ADDRESS,
    HOME_ORDER,
    OPT_OUT,
    LISTING_KEY,
    PHONE,
    has_listing_key,
    read_homes,
    read_notes,
)
from feedweir.plans.listings.sync import LISTING_NOTE, is_opted_out, get_synced_homes
from feedweir.sources.tables import DEFAULT_RUN_TIME
from feedweir.storage.scratch import truncate_lineage


def get_latest_per_listing(homes: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest row per phone and address, where neither is blank."""
    keyed_homes = homes.filter(has_listing_key()).select(
        *LISTING_KEY, *HOME_ORDER, *columns
    )
    return last_per_key(keyed_homes, LISTING_KEY, HOME_ORDER).select(
        *LISTING_KEY, *columns
    )


def agent_optout_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's latest opt-out value and flag conflicts among notes from that run."""
    notes = read_notes(spark, data_dir).filter(isnotnull(PHONE))
    latest_per_run = last_per_key(
        notes.select(PHONE, "note_id", "ts_job", OPT_OUT),
        [PHONE, "ts_job"],
        ["note_id"],
        tied_notes=count("*"),
        flagged_notes=count_if(is_opted_out()),
    )
    flagged_count = col("flagged_notes")
    return last_per_key(
        latest_per_run, [PHONE], ["ts_job"], ever_opted_out=F.max(flagged_count) > 0
    ).select(
        PHONE,
        "note_id",
        "ts_job",
        OPT_OUT,
        is_opted_out().alias("opted_out"),
        "ever_opted_out",
        "tied_notes",
        ((flagged_count > 0) & (flagged_count < col("tied_notes"))).alias(
            "conflicting"
        ),
    )


def optout_leaks(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return listings retained by a sync despite an agent opt-out, matching on normalized phone."""
    normalized_phone = phone_digits(PHONE)
    history = read_notes(spark, data_dir)
    latest_notes = get_latest_notes(
        history.withColumn("phone_digits", normalized_phone),
        ["phone_digits"],
        [OPT_OUT],
    )
    opt_outs = Lookup(
        latest_notes.filter(is_opted_out()).drop(OPT_OUT), ["phone_digits"]
    )
    cause = when(isnotnull(LISTING_NOTE), "listing_note").otherwise("phone_spelling")
    synced_homes = get_synced_homes(
        read_homes(spark, data_dir), history, run_time
    ).select(
        "home_id",
        *LISTING_KEY,
        normalized_phone.alias("phone_digits"),
        cause.alias("cause"),
    )
    joined = join_lookups(truncate_lineage(synced_homes), ["home_id"], opt_out=opt_outs)
    return joined.filter(isnotnull("opt_out")).select(
        "home_id",
        *LISTING_KEY,
        "phone_digits",
        col("opt_out.note_id").alias("optout_note_id"),
        "cause",
    )


def agent_call_queue(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    max_addresses: int = 3,
) -> DataFrame:
    """Return one row per agent with uncalled listings, including their top addresses by price."""
    synced_homes = get_synced_homes(
        read_homes(spark, data_dir), read_notes(spark, data_dir), run_time
    )
    flagged_homes = synced_homes.withColumn("open", ~has_text("already_called"))
    listings = truncate_lineage(
        get_latest_per_address(flagged_homes, PHONE, "list_price", "open").filter(
            has_listing_key()
        )
    )
    is_open = col("open")
    agent_totals = listings.groupBy(PHONE).agg(
        count_if(is_open).alias("open_listings"),
        count_if(~is_open).alias("called_listings"),
        coalesce(F.sum(when(is_open, col("list_price"))), lit(0.0)).alias("open_value"),
    )
    order_by = [desc_nulls_last("list_price"), desc("home_id")]
    ranked_addresses = sort_array(collect_list(struct("place", ADDRESS)))[ADDRESS]
    top_listings = top_per_key(
        listings.filter(is_open), [PHONE], order_by, max_addresses
    )
    return agent_totals.join(
        top_listings.groupBy(PHONE).agg(ranked_addresses.alias("top_addresses")), PHONE
    )


def outreach_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per office that were annotated, called, marked for email or opted out."""
    stages = {
        "called": "already_called",
        "to_email": "send_email",
        "opted_out": OPT_OUT,
    }
    stage_flags = {stage: has_text(column) for stage, column in stages.items()}
    notes = get_latest_notes(
        read_notes(spark, data_dir).withColumns(stage_flags), LISTING_KEY, list(stages)
    )
    listings = get_latest_per_listing(read_homes(spark, data_dir), "list_office_name")
    by_office = listings.join(notes, list(LISTING_KEY), "left").groupBy(
        "list_office_name"
    )
    return by_office.agg(
        count("*").alias("listings"),
        count("note_id").alias("annotated"),
        *(count_if(stage).alias(stage) for stage in stages),
    ).withColumn("call_rate", col("called") / col("listings"))
