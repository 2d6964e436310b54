"""Conversations with contacts: sessions of messages, and contacts whom messages no longer reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions import dates as D
from runlens.operators.messages import FAILURE_STATUSES, latest_messages
from runlens.operators.timeline import greatest_before
from runlens.sources.tables import read_table

SESSION_GAP_HOURS = 24
UNREACHABLE_HOURS = 72


def sessions(messages: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Sessions of ``messages`` (``id``, ``contact_uuid``, ``direction``, ``created_on``), apart by more than ``gap_hours``.

    A reply is an incoming message right after an outgoing one of the same session.
    """
    order = ["created_on", "id"]
    followed = greatest_before(messages, "contact_uuid", "created_on", order,
                               F.struct("created_on", "id", "direction"), "previous", with_itself=False)
    gap = D.micros("created_on") - D.micros("previous.created_on")
    begins = F.coalesce(gap > gap_hours * D.MICROS_PER_HOUR, F.lit(True))
    replies = ~begins & (F.col("direction") == "in") & (F.col("previous.direction") == "out")
    marked = followed.select("id", "contact_uuid", "created_on", "direction", F.when(begins, F.col("created_on")).alias("begin"),
                             F.when(replies, gap).alias("waited"))
    placed = greatest_before(marked, "contact_uuid", "created_on", order, F.col("begin"), "started_on")
    return placed.groupBy("contact_uuid", "started_on").agg(
        F.max("created_on").alias("ended_on"), F.count_if(F.col("direction") == "in").alias("msgs_in"),
        F.count_if(F.col("direction") == "out").alias("msgs_out"), F.count("waited").alias("replies"),
        (F.sum("waited") / F.count("waited") / 1_000_000).alias("mean_reply_seconds"))


def message_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each contact's messages grouped into conversations, with how fast the contact replied."""
    return sessions(latest_messages(read_table(spark, root, "msg_records"), [
        F.col("contact.uuid").alias("contact_uuid"), "direction", "created_on"]))


def failure_spells(messages: DataFrame) -> DataFrame:
    """Series of failed messages to a contact without a delivered one between them.

    ``messages`` has ``id``, ``contact_uuid``, ``status`` and ``created_on``. ``recovered_on`` is when the
    delivered message was created that ended the spell, null if none did.
    """
    delivered = F.col("status") == "delivered"
    told = messages.where(delivered | F.col("status").isin(*FAILURE_STATUSES))
    # All failures since a delivery, and the next delivery, have the same last delivery before them.
    since = greatest_before(told, "contact_uuid", "created_on", ["created_on", "id"],
                            F.when(delivered, F.struct("created_on", "id")), "since", with_itself=False)
    return since.groupBy("contact_uuid", "since").agg(
        F.min(F.when(~delivered, F.col("created_on"))).alias("first_failed_on"), F.count_if(~delivered).alias("failures"),
        F.min(F.when(delivered, F.col("created_on"))).alias("recovered_on")).where("failures > 0").drop("since")


def unreachable(spells: DataFrame, latest: DataFrame, hours: int = UNREACHABLE_HOURS) -> DataFrame:
    """The ``spells`` that lasted more than ``hours``; open ones last until the only value of ``latest``."""
    lasted = D.micros(F.coalesce("recovered_on", "_latest")) - D.micros("first_failed_on")
    return spells.join(F.broadcast(latest.toDF("_latest"))).where(lasted > hours * D.MICROS_PER_HOUR).drop("_latest")
