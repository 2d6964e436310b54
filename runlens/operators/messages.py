"""Messages: current versions and the flat export layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.text import scrub_text
from runlens.operators.versions import latest_versions

FAILURE_STATUSES = ("failed", "errored")


def latest_messages(records: DataFrame, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """Current version of each message id (a status change lands a new version)."""
    return latest_versions(records, "id", columns=columns)


def message_rows(messages: DataFrame, scrub: bool = True, also: Sequence[str] = ()) -> DataFrame:
    """Flat export layout: contact expanded, first two labels, text scrubbed; ``also`` names columns to keep."""
    text = scrub_text("text") if scrub else F.col("text")
    return messages.select(
        "id", "broadcast", F.col("contact.uuid").alias("contact_uuid"),
        F.col("contact.name").alias("contact_name"), "urn", "direction", "type", "status", "folder",
        "archived", F.get(F.col("labels"), 0).alias("labels_0"), F.get(F.col("labels"), 1).alias("labels_1"),
        text.alias("text"), "created_on", "sent_on", "modified_on", *also)


def select_messages(messages: DataFrame, folder: str | None = None,
                    statuses=None) -> DataFrame:
    """Messages in ``folder`` (any when None) whose status is in ``statuses`` (any when None)."""
    out = messages
    if folder is not None:
        out = out.where(F.col("folder") == F.lit(folder))
    if statuses is not None:
        out = out.where(F.col("status").isin(list(statuses)))
    return out
