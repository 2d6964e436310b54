"""Sessions, alerts, contact states, matching, shared paths and reach, on small made-up rows and against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from runlens.operators.timeline import greatest_before
from runlens.plans import matching, paths, reach, reports
from runlens.plans.conversations import failure_spells, sessions
from runlens.sources.schemas import schema
from runlens.streaming import alerts

START = dt.datetime(2026, 3, 1, 12)


def hours(h: float) -> dt.datetime:
    return START + dt.timedelta(hours=h)


def test_last_value_is_carried_over_days(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice("ab"), hours(rng.randint(0, 200)), rng.random() < 0.3) for i in range(300)]
    df = spark.createDataFrame([*rows, (999, None, hours(1), True)], "id long, who string, at timestamp, marked boolean")
    for with_itself in (True, False):
        got = {r.id: r.last and r.last.id for r in greatest_before(
            df, "who", "at", ["at", "id"], F.when(F.col("marked"), F.struct("at", "id")), "last", with_itself).collect()}
        for i, who, at, marked in rows:
            before = [(a, j) for j, w, a, m in rows if m and w == who and ((a, j) < (at, i) or with_itself and j == i)]
            assert got[i] == (max(before)[1] if before else None)
        assert 999 not in got


def test_sessions_split_after_a_day_of_silence(spark):
    rows = [(1, "a", "out", hours(0)), (2, "a", "in", hours(1)), (3, "a", "in", hours(25)), (4, "a", "in", hours(49.5)),
            (6, "a", "in", hours(50.5)), (5, "a", "out", hours(50)), (7, "b", "in", hours(0)), (8, None, "in", hours(0))]
    got = sorted((r.contact_uuid, r.started_on, r.ended_on, r.msgs_in, r.msgs_out, r.replies, r.mean_reply_seconds) for r in sessions(
        spark.createDataFrame(rows, "id long, contact_uuid string, direction string, created_on timestamp")).collect())
    assert got == [("a", hours(0), hours(25), 2, 1, 1, 3600.0), ("a", hours(49.5), hours(50.5), 2, 1, 1, 1800.0),
                   ("b", hours(0), hours(0), 1, 0, 0, None)]


def test_failure_spells(spark):
    rows = [(i, "a", status, hours(h)) for i, (status, h) in enumerate([
        ("delivered", 0), ("failed", 1), ("sent", 2), ("errored", 30), ("delivered", 80), ("delivered", 81), ("failed", 90)])]
    got = sorted((r.first_failed_on, r.failures, r.recovered_on) for r in failure_spells(
        spark.createDataFrame(rows, "id long, contact_uuid string, status string, created_on timestamp")).collect())
    assert got == [(hours(1), 2, hours(80)), (hours(90), 1, None)]


def message(id_, status, created, fetched, contact="a"):
    return (id_, None, (contact, "Ana"), "tel:+1", "out", "inbox", status, "sent", False, [], "hi", hours(created), None,
            hours(fetched), hours(fetched))


def test_alerts_are_raised_once_and_corrected(spark, tmp_path):
    landing, store, checkpoint = (str(tmp_path / part) for part in ("landing", "store", "checkpoint"))
    raised = lambda: sorted((r.batch, r.contact_uuid) for r in alerts.read_batches(spark, f"{store}/alerts", alerts.ALERT_SCHEMA).collect())

    def land(*rows):
        spark.createDataFrame(list(rows), schema("msg_records")).coalesce(1).write.mode("append").parquet(landing)
        return [(r.contact_uuid, r.first_failed_on, r.failures, r.recovered_on) for r in alerts.stream_unreachable_contacts(
            spark, landing, store, checkpoint).collect()]

    assert land(message(1, "failed", 0, 0), message(2, "wired", 1, 1)) == []
    assert land(message(3, "sent", 73, 73, "b")) == [("a", hours(0), 1, None)] and raised() == [(1, "a")]
    assert land(message(4, "failed", 74, 74)) == [("a", hours(0), 2, None)] and raised() == [(1, "a")]
    # A batch that is replayed writes the same, and a version that lands late withdraws the alert.
    alerts.raise_alerts(spark, store, 2)
    assert raised() == [(1, "a")]
    assert land(message(2, "delivered", 1, 80)) == []


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_similar_name_is_missed(spark):
    rng = random.Random(2)
    names = {"".join(rng.choices("ab ", k=rng.randint(1, 16))).strip() or "a" for _ in range(250)}
    for name in list(names)[:150]:
        for _ in range(rng.randint(1, 3)):
            at = rng.randint(0, len(name))
            name = name[:at] + rng.choice(["", "a", "ñ"]) + name[at + rng.randint(0, 1):]
        names.add(name or "b")
    df = spark.createDataFrame([(n,) for n in names], "name string")
    fit = lambda a, b: edit_distance(a, b) <= min(2, max(len(a), len(b)) // 5)
    got = {tuple(r) for r in matching.similar_names(df, df).collect()}
    assert got == {(a, b) for a in names for b in names if abs(len(a) - len(b)) <= 2 and fit(a, b)}


def test_suggested_contacts(spark):
    rows = spark.createDataFrame([(1, "52 30 0000 0001", " María  López"), (2, "12", "Jos"), (3, "", ""), (4, "x", None)],
                                 "row_no long, phone string, name string")
    contacts = spark.createDataFrame([("a", "+523000000001", "otra"), ("b", None, "MARIA LOPES"), ("c", "12", "jos"), ("d", "", " ")],
                                     "uuid string, phone string, name string")
    got = sorted(tuple(r) for r in matching.suggest_contacts(rows, contacts).collect())
    assert got == [(1, "a", True, edit_distance("maria lopez", "otra")), (1, "b", False, 1), (2, "c", False, 0)]


def test_frequent_stretches(spark, tmp_path):
    rng = random.Random(3)
    runs = [(rng.choice("fg"), [rng.choice("ABC") for _ in range(rng.randint(0, 9))]) for _ in range(60)]
    runs += [("f", list("ABABABABABAB"))] * 9 + [("h", [])] * 3
    want = {}
    for flow in "fgh":
        of_flow = [r for f, r in runs if f == flow]
        walked = Counter(s for r in of_flow for s in {tuple(r[i:j]) for i in range(len(r)) for j in range(i + 2, len(r) + 1)})
        frequent = {s: n for s, n in walked.items() if 10 * n >= len(of_flow)}
        within = lambda s, t: s != t and any(t[i:i + len(s)] == s for i in range(len(t)))
        want |= {(flow, s): (n, n / len(of_flow)) for s, n in frequent.items() if not any(within(s, t) for t in frequent)}
    got = paths.frequent_stretches(spark.createDataFrame(runs, "flow_uuid string, nodes array<string>"), str(tmp_path)).collect()
    assert len(got) == len(want) and {(r.flow_uuid, tuple(r.nodes)): (r.runs, r.share) for r in got} == want


def test_reach_of_any_range_of_days(spark, tmp_path):
    runs = [(f"c{i % 7}", hours(24 * (i % 5)) if i % 5 != 3 else hours(0)) for i in range(40)] + [(None, hours(0))]
    days = reach.write_daily_reach(spark.createDataFrame(runs, "contact_uuid string, created_on timestamp"), str(tmp_path))
    some = [c for c, at in runs if hours(24) <= at <= hours(48)]
    assert tuple(reach.reach(days, "2026-03-02", "2026-03-03").first()) == (len(some), len(set(some)))
    assert tuple(reach.reach(days, "2027-01-01", "2027-01-02").first()) == (0, 0)
    got = {(r.day.day, r.days): (r.runs, r.contacts) for r in reach.rolling_reach(days, (1, 7)).collect()}
    assert got[4, 1] == (0, 0) and got[5, 7] == (41, 7) and len(got) == 10


def test_headers_are_renamed_all_at_once(spark):
    sheet = spark.createDataFrame([("1", "2", "3")], "a string, b string, `No.` string")
    named = reports.select_rename(sheet, {"a": "b", "b": "a", "absent": "x", "no.": "y", "No.": "no"})
    assert named.first().asDict() == {"b": "1", "a": "2", "no": "3"}
    assert reports.select_rename(sheet, {"No.": "no"}, ["no", "absent", "a"]).columns == ["no", "a"]
    assert reports.stack_sheets([sheet, sheet.drop("b")], {}, ["b", "a"]).collect() == [("2", "1"), (None, "1")]
    with pytest.raises(ValueError):
        reports.select_rename(sheet, {"a": "b"})
