"""Structured Streaming loads of landed record versions.

Landed files (runs, messages, contacts) are read as a file stream with the
declared schema. Each micro-batch is merged into a versioned batch store
(:mod:`runlens.sources.versioned`) under its epoch number, so a batch that is
replayed after a failure overwrites its own output and changes nothing. The
checkpoint records which files were processed, so a restarted query resumes
where it stopped; ``trigger(availableNow=True)`` catches up and stops.

Why ``foreachBatch`` and not a stateful aggregation: a re-fetched run
replaces its earlier version however late it lands, which is an upsert, not
late data. No watermark can bound it, and ranking windows are not allowed on
streams, while a batch function can run the same batch code as the
non-streaming jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens.functions.dates import local_day
from runlens.operators.messages import latest_messages, message_rows
from runlens.operators.runs import latest_runs
from runlens.operators.versions import latest_versions
from runlens.plans.analytics import daily_activity
from runlens.plans.incremental import RUN_VERSION, VERSIONED_SCHEMA, current_steps, merge_runs
from runlens.sources.schemas import schema, simple_schema
from runlens.sources.tables import read_table
from runlens.sources.versioned import BATCH_COL, compact, read_batches, read_current, write_batch

VERSION = ("modified_on", "fetched_on")
#: Micro-batches after which a load merges the small files of its store.
COMPACT_EVERY = 50


def landed_stream(spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def catch_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
             name: str | None = None) -> None:
    """Process every landed file not yet in the checkpoint, then stop."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()


def keep_compact(spark: SparkSession, store: str, schema: StructType, key: str, version: Sequence[str], epoch: int) -> None:
    """Compact the batches before number ``epoch`` every ``COMPACT_EVERY`` ones.

    Only the batch at hand can be replayed, and it isn't among them.
    """
    if epoch and epoch % COMPACT_EVERY == 0:
        compact(spark, store, schema, key, version, epoch - 1)


# -- run steps --------------------------------------------------------------------------------

def stream_runs(spark: SparkSession, landing: str, defs_root: str, store: str, checkpoint: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Keep the run-steps store current from landed run files; returns the current steps."""
    defs = read_table(spark, defs_root, "flow_defs")

    def process(batch: DataFrame, epoch: int) -> None:
        merge_runs(batch, defs, store, epoch)
        keep_compact(spark, store, VERSIONED_SCHEMA, "id", RUN_VERSION, epoch)

    catch_up(landed_stream(spark, landing, "flow_runs", files_per_batch), process, checkpoint)
    return current_steps(spark, store)


# -- messages ---------------------------------------------------------------------------------

MESSAGE_STORE_SCHEMA = simple_schema(
    "id bigint, broadcast bigint, contact_uuid string, contact_name string, urn string, direction string, "
    "type string, status string, folder string, archived boolean, labels_0 string, labels_1 string, "
    "text string, created_on timestamp, sent_on timestamp, modified_on timestamp, fetched_on timestamp")


def stream_messages(spark: SparkSession, landing: str, store: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Keep the current, scrubbed message table from landed message versions."""

    def process(batch: DataFrame, epoch: int) -> None:
        write_batch(message_rows(latest_messages(batch), also=["fetched_on"]), store, epoch)
        keep_compact(spark, store, MESSAGE_STORE_SCHEMA, "id", VERSION, epoch)

    catch_up(landed_stream(spark, landing, "msg_records", files_per_batch), process, checkpoint)
    return read_current(spark, store, MESSAGE_STORE_SCHEMA, "id", VERSION).drop("fetched_on")


# -- contact snapshot -------------------------------------------------------------------------

CONTACT_STORE_SCHEMA = simple_schema(
    "uuid string, phone string, name string, modified_on timestamp, fetched_on timestamp")


def stream_contacts_snapshot(spark: SparkSession, landing: str, store: str, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Keep the (uuid, phone, name, modified_on) snapshot used for phone lookups."""

    def process(batch: DataFrame, epoch: int) -> None:
        latest = latest_versions(batch.select("uuid", "phone", "name", "modified_on", "fetched_on"), "uuid")
        write_batch(latest, store, epoch)
        keep_compact(spark, store, CONTACT_STORE_SCHEMA, "uuid", VERSION, epoch)

    catch_up(landed_stream(spark, landing, "contact_records", files_per_batch), process, checkpoint)
    return read_current(spark, store, CONTACT_STORE_SCHEMA, "uuid", VERSION).drop("fetched_on")


# -- daily activity ---------------------------------------------------------------------------

RUN_STATE_SCHEMA = simple_schema(
    "id bigint, day date, flow_uuid string, contact_uuid string, responded boolean, exit_type string, "
    "modified_on timestamp, fetched_on timestamp")
ACTIVITY_SCHEMA = simple_schema(
    "day date, flow_uuid string, runs bigint, completed bigint, responded bigint, contacts bigint")


def update_daily_activity(batch: DataFrame, state: str, activity: str, epoch: int) -> None:
    """Store the run versions of one micro-batch and recount the days they touch.

    A day is touched when a run starts on it in a new version, or did so in the version that
    this one replaces. Only batches up to this one are read, so a batch that is replayed,
    wherever it stopped, writes the same again. A touched day that has lost all its runs gets
    a row without runs, which hides its earlier counts.
    """
    spark = batch.sparkSession
    runs = latest_runs(batch, [
        local_day("created_on").alias("day"), F.col("flow.uuid").alias("flow_uuid"),
        F.col("contact.uuid").alias("contact_uuid"), "responded", "exit_type", "modified_on", "fetched_on"])
    write_batch(runs, state, epoch)
    versions = read_batches(spark, state, RUN_STATE_SCHEMA, epoch)
    new = versions.where(F.col(BATCH_COL) == epoch).select("id")
    touched = versions.join(new, "id", "left_semi").select("day").distinct()
    # Only runs that were ever counted on a touched day can count there now.
    concerned = versions.join(touched, "day", "left_semi").select("id").distinct()
    current = latest_versions(versions.join(concerned, "id", "left_semi"), "id", (*VERSION, BATCH_COL))
    counts = daily_activity(current.join(touched, "day", "left_semi"))
    emptied = touched.join(counts, "day", "left_anti").withColumn("runs", F.lit(0).cast("bigint"))
    write_batch(counts.unionByName(emptied, allowMissingColumns=True), activity, epoch)


def stream_flow_daily_activity(spark: SparkSession, landing: str, state: str, activity: str, checkpoint: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Maintain runs per local day and flow as run versions land, late ones included."""

    def process(batch: DataFrame, epoch: int) -> None:
        update_daily_activity(batch, state, activity, epoch)
        keep_compact(spark, state, RUN_STATE_SCHEMA, "id", VERSION, epoch)
        keep_compact(spark, activity, ACTIVITY_SCHEMA, "day", (), epoch)

    catch_up(landed_stream(spark, landing, "flow_runs", files_per_batch), process, checkpoint)
    return current_daily_activity(spark, activity)


def current_daily_activity(spark: SparkSession, activity: str) -> DataFrame:
    """The counts of each day from the last batch that touched it."""
    return read_current(spark, activity, ACTIVITY_SCHEMA, "day", ()).where("runs > 0")
