"""Loads that are repeated, stopped or resumed, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from runlens.functions import dates as D
from runlens.plans import exports, reports
from runlens.sources.schemas import schema
from runlens.sources.tables import read_table
from runlens.streaming import loads

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def run_version(id_, created_day, fetched_day, contact="c-1", exit_type=None):
    """A made-up version of a run, created and fetched so many days after the first."""
    created, fetched = NOON + dt.timedelta(days=created_day), NOON + dt.timedelta(days=fetched_day)
    return (id_, ("flow-a", "Flow A"), (contact, "Ana"), True, created, fetched, None, exit_type, [], {}, fetched)


def counts(spark, store):
    return {r.day.day: (r.runs, r.completed, r.contacts) for r in loads.current_daily_activity(spark, store).collect()}


def test_a_run_that_moves_to_another_day_counts_once(spark, tmp_path):
    state, activity = str(tmp_path / "state"), str(tmp_path / "activity")
    first = spark.createDataFrame([run_version(1, 0, 0), run_version(2, 1, 1, "c-2")], schema("flow_runs"))
    moved = spark.createDataFrame([run_version(1, 1, 2, exit_type="completed")], schema("flow_runs"))
    loads.update_daily_activity(first, state, activity, 0)
    assert counts(spark, activity) == {1: (1, 0, 1), 2: (1, 0, 1)}
    # The second batch stops between its two writes, then runs again, then once more.
    loads.update_daily_activity(moved, state, str(tmp_path / "lost"), 1)
    for _ in range(2):
        loads.update_daily_activity(moved, state, activity, 1)
        assert counts(spark, activity) == {2: (2, 1, 2)}


def test_an_older_version_that_lands_late_changes_nothing(spark, tmp_path):
    state, activity = str(tmp_path / "state"), str(tmp_path / "activity")
    for epoch, version in enumerate([run_version(1, 1, 5), run_version(1, 0, 3)]):
        loads.update_daily_activity(spark.createDataFrame([version], schema("flow_runs")), state, activity, epoch)
    assert counts(spark, activity) == {2: (1, 0, 1)}


def test_streams_of_messages_and_contacts_resume(spark, tmp_path):
    def message(id_, status, day):
        at = NOON + dt.timedelta(days=day)
        return (id_, None, ("c-1", "Ana"), "tel:+1", "out", "inbox", status, "sent", False, [], "a,b", NOON, None, at, at)

    def contact(phone, day):
        at = NOON + dt.timedelta(days=day)
        return ("c-1", "Ana", None, [], phone, [], {}, False, False, NOON, at, at)

    for table, first, second, job, expected in [
            ("msg_records", message(1, "wired", 0), message(1, "delivered", 1), loads.stream_messages, ("status", "delivered")),
            ("contact_records", contact("+1", 0), contact("+2", 1), loads.stream_contacts_snapshot, ("phone", "+2"))]:
        landing, store, checkpoint = (str(tmp_path / table / part) for part in ("landing", "store", "checkpoint"))
        for row in (first, second):
            spark.createDataFrame([row], schema(table)).coalesce(1).write.mode("append").parquet(landing)
            rows = job(spark, landing, store, checkpoint).collect()
        assert [r[expected[0]] for r in rows] == [expected[1]]


def test_worklist_appends_can_be_repeated(spark, tmp_path):
    sheet = str(tmp_path / "sheet")

    def batch(*contacts):
        return spark.createDataFrame([(c,) for c in contacts], "contact string").select(
            *[F.col("contact") if c == "contact" else F.lit("x").alias(c) for c in reports.WORKLIST_COLUMNS])

    def rows():
        return sorted((r.row_no, r.contact) for r in reports.read_worklist(spark, sheet).collect())

    assert reports.append_to_worklist(sheet, batch("b", "a")) == 1
    assert reports.append_to_worklist(sheet, batch("c")) == 2
    assert rows() == [(2, "a"), (3, "b"), (4, "c")]
    reports.append_to_worklist(sheet, batch("c"), load=2)
    reports.append_to_worklist(sheet, batch("z").where("false"))
    assert rows() == [(2, "a"), (3, "b"), (4, "c")]


def test_unknown_flow_is_reported(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    assert exports.export_flow_runs(spark, sf0001, "no such flow", out).isEmpty()
    assert [r.name for r in spark.read.parquet(f"{out}/unknown_flows").collect()] == ["no such flow"]
    known = read_table(spark, sf0001, "flow_list").first().name
    exports.export_flow_runs(spark, sf0001, known, out)
    assert spark.read.parquet(f"{out}/unknown_flows").isEmpty()


def test_only_utc_instants_are_read(spark):
    texts = ["2026-03-15T12:00:00Z", "2026-03-15T12:00:00.123456Z", "2026-03-15T12:00:00", "2026-03-15", "T12:00", "",
             "2026-13-15T12:00:00Z", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in df.where(D.parse_instant("t").isNotNull()).orderBy("i").collect()] == [0, 1]
