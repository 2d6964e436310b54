"""Alerts for contacts whom no message reaches any more, kept up to date as messages land.

Each micro-batch stores its message versions and works out anew the spells of failures of the
contacts that these concern, so a late version can correct or withdraw an alert. Alerts
are also appended to an outbox, each once. All stores hold one folder for
each batch, so one that is replayed writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.dates import instant_text
from runlens.operators.messages import latest_messages
from runlens.operators.versions import latest_versions
from runlens.plans.conversations import failure_spells, unreachable
from runlens.sources.schemas import simple_schema
from runlens.sources.versioned import BATCH_COL, read_batches, read_current, write_batch
from runlens.streaming.loads import VERSION, catch_up, keep_compact, landed_stream

MESSAGE_SCHEMA = simple_schema("id bigint, contact_uuid string, status string, created_on timestamp, modified_on timestamp, "
                               "fetched_on timestamp")
SPELL_COLUMNS = ("contact_uuid", "first_failed_on", "failures", "recovered_on")
SPELL_SCHEMA = simple_schema("contact_uuid string, first_failed_on timestamp, failures bigint, recovered_on timestamp")
ALERT_SCHEMA = simple_schema("alert string, contact_uuid string, first_failed_on timestamp, failures bigint, recovered_on timestamp")


def update_spells(batch: DataFrame, store: str, epoch: int) -> None:
    """Store the message versions of one micro-batch and the spells of the contacts that they concern.

    A contact without spells gets an empty row, which hides earlier ones.
    """
    spark = batch.sparkSession
    write_batch(latest_messages(batch, [F.col("contact.uuid").alias("contact_uuid"), "status", "created_on", "modified_on",
                                        "fetched_on"]), f"{store}/messages", epoch)
    versions = read_batches(spark, f"{store}/messages", MESSAGE_SCHEMA, epoch)
    new = versions.where(F.col(BATCH_COL) == epoch).select("id")
    touched = versions.join(new, "id", "left_semi").where("contact_uuid IS NOT NULL").select("contact_uuid").distinct()
    # Only messages that were ever theirs can be theirs now.
    concerned = versions.join(touched, "contact_uuid", "left_semi").select("id").distinct()
    current = latest_versions(versions.join(concerned, "id", "left_semi"), "id", (*VERSION, BATCH_COL))
    spells = failure_spells(current.join(touched, "contact_uuid", "left_semi"))
    write_batch(touched.join(spells, "contact_uuid", "left").select(*SPELL_COLUMNS), f"{store}/spells", epoch)


def current_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Spells of failures that lasted more than three days, open ones up to the latest message of all."""
    spells = read_current(spark, f"{store}/spells", SPELL_SCHEMA, "contact_uuid", ()).where("first_failed_on IS NOT NULL")
    latest = read_batches(spark, f"{store}/messages", MESSAGE_SCHEMA).agg(F.max("created_on"))
    return unreachable(spells, latest).select(*SPELL_COLUMNS)


def raise_alerts(spark: SparkSession, store: str, epoch: int) -> None:
    """Append the alerts that no earlier batch raised to the outbox."""
    alerts = current_alerts(spark, store).select(
        F.concat_ws(" ", "contact_uuid", instant_text("first_failed_on")).alias("alert"), *SPELL_COLUMNS)
    if epoch:
        raised = read_batches(spark, f"{store}/alerts", ALERT_SCHEMA, epoch - 1).select("alert")
        alerts = alerts.join(raised, "alert", "left_anti")
    write_batch(alerts, f"{store}/alerts", epoch)


def stream_unreachable_contacts(spark: SparkSession, landing: str, store: str, checkpoint: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Keep the alerts current from landed message versions; returns those that now hold."""

    def process(batch: DataFrame, epoch: int) -> None:
        update_spells(batch, store, epoch)
        raise_alerts(spark, store, epoch)
        keep_compact(spark, f"{store}/messages", MESSAGE_SCHEMA, "id", VERSION, epoch)
        keep_compact(spark, f"{store}/spells", SPELL_SCHEMA, "contact_uuid", (), epoch)
        keep_compact(spark, f"{store}/alerts", ALERT_SCHEMA, "alert", (), epoch)

    catch_up(landed_stream(spark, landing, "msg_records", files_per_batch), process, checkpoint)
    return current_alerts(spark, store)
