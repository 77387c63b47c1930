"""Graph analysis of listing agents: identity resolution and co-listing centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from feedweir.functions.text import blank_to_null, mailbox, phone_digits
from feedweir.operators.graphs import connected_components, page_rank
from feedweir.operators.skew import Lookup, join_lookups
from feedweir.plans.listings.schema import CO_PHONE, PHONE, read_homes, read_notes
from feedweir.plans.listings.sync import is_opted_out
from feedweir.storage.scratch import truncate_lineage


def build_identity_clusters(homes: DataFrame, note_history: DataFrame) -> DataFrame:
    """Cluster phone numbers linked by shared email addresses, returning one row per number."""
    digits = phone_digits(PHONE).alias("node")
    node = col("node")
    raw_contacts = homes.select(PHONE, "list_agent_email").distinct()
    contacts = raw_contacts.select(digits, mailbox("list_agent_email").alias("mailbox"))
    contacts = truncate_lineage(contacts.filter(node.isNotNull()).distinct())

    # Linking a mailbox's phone numbers to its lowest one connects them all with one edge each.
    min_phones = Lookup(
        contacts.groupBy("mailbox").agg(F.min(node).alias("phone")), ["mailbox"]
    )
    with_min_phone = join_lookups(contacts, ["node"], first=min_phones)
    edges = truncate_lineage(with_min_phone.select(node, "first.phone"))
    mailbox_count = count_if(node == col("phone")).alias("mailboxes")
    opted_out = note_history.filter(is_opted_out()).select(
        digits, lit(True).alias("opted_out")
    )
    phones = truncate_lineage(
        edges.groupBy(node)
        .agg(mailbox_count)
        .join(connected_components(edges.toDF("a", "b")), "node", "left")
        .join(opted_out.distinct(), "node", "left")
        .withColumn("component", coalesce("component", node))
    )
    clusters = phones.groupBy("component").agg(
        F.min(node).alias("cluster_key"),
        count("*").alias("phones"),
        F.sum("mailboxes").alias("mailboxes"),
        (count("opted_out") > 0).alias("ever_opted_out"),
    )
    members = join_lookups(phones, ["node"], cluster=Lookup(clusters, ["component"]))
    return members.select(node.alias("phone_digits"), "cluster.*")


def agent_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group phone numbers by agent or team, so an opt-out can be applied to all their numbers."""
    return build_identity_clusters(
        read_homes(spark, data_dir), read_notes(spark, data_dir)
    )


def colisting_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each agent's co-listing partner count and PageRank, to help prioritize calls."""
    edges = read_homes(spark, data_dir).select(
        blank_to_null(PHONE), blank_to_null(CO_PHONE)
    )
    return page_rank(edges.toDF("a", "b"), iterations).toDF(
        "phone", "partners", "influence"
    )
