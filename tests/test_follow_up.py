"""Funnels, retries, answers, cohorts and worklists over time, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from runlens.plans import analytics, cohorts, exports, incremental, reports
from runlens.plans.run_steps import run_steps_frame
from runlens.sources.pages import scan_records
from runlens.sources.schemas import schema

START = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def at(days=0, seconds=0):
    return START + dt.timedelta(days=days, seconds=seconds)


def same(time, days=0, seconds=0):
    return time is not None and time == at(days, seconds).replace(tzinfo=None)


@pytest.fixture
def land(spark, tmp_path):
    """Write made-up rows as landed tables and return their folder."""
    def write(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, schema(name)).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def run(id_, path=(), values=None, flow="f", contact="c", modified=0):
    return (id_, (flow, "Flow"), (contact, "Ana"), True, at(), at(modified), None, None, [(n, at()) for n in path],
            values or {}, at(modified))


def message(id_, status, days=0, seconds=0, contact="c", direction="out", folder="inbox"):
    return (id_, None, (contact, "Ana"), "tel:+1", direction, "inbox", status, folder, False, [], "hi", at(days, seconds), None,
            at(days, seconds), at(days, seconds))


def contact(uuid, groups=(), fields=None, phone=None, modified=0, created=0):
    return (uuid, "Ana", None, [], phone, [(g, g) for g in groups], fields or {}, False, False, at(created), at(modified), at(modified))


def definition(nodes, day=0, doc="d"):
    return (doc, at(day), [(("f", "Flow", 1), [(n, []) for n in nodes])])


def test_flow_funnel(spark, land):
    root = land(flow_defs=[definition(["old"], 0, "d0"), definition(["a", "b", "a", "c"], 1)],
                flow_runs=[run(1, "aba"), run(2, "a"), run(3), run(4, "z"), run(4, "b", modified=1), run(5, "a", flow="other")])
    got = sorted((r.position, r.node, r.runs, r.reached, r.share) for r in analytics.flow_funnel(spark, root).collect())
    assert got == [(1, "a", 4, 2, 0.5), (2, "b", 4, 2, 0.5), (3, "c", 4, 0, 0.0)]


def test_failed_message_retries(spark, land):
    root = land(msg_records=[
        message(1, "delivered", seconds=-5), message(2, "failed"), message(3, "errored", seconds=10),
        message(4, "delivered", seconds=10), message(5, "delivered", seconds=12), message(6, "failed", days=2),
        message(7, "delivered", days=4), message(8, "failed", contact="d"), message(9, "failed", contact=None)])
    got = {(r.contact_uuid, r.day.day): (r.failed, r.seconds_to_delivery) for r in analytics.failed_message_retries(spark, root).collect()}
    assert got == {("c", 1): (2, 2.0), ("c", 3): (1, 2 * 86400.0), ("d", 1): (1, None)}


def test_latest_survey_answers(spark, land):
    root = land(flow_runs=[
        run(1, values={"age": ("n", at(1), "30", "numeric"), "name": ("m", at(), None, None)}),
        run(2, values={"age": ("n", at(1), " 31", None)}), run(3, values={"age": ("n", None, "9", None)})])
    got = [(r.label, r.value, r.category, r.answers) for r in analytics.latest_survey_answers(spark, root).collect()]
    assert got == [("age", " 31", None, 3)]


def test_arm_retention(spark, land):
    arm = {"ext_cl_treatmentarm": "1"}
    root = land(contact_records=[contact("c", fields=arm), contact("d", fields=arm, created=7), contact("e")],
                msg_records=[message(1, "sent"), message(2, "x", 8, direction="in"), message(3, "x", 9, direction="in"),
                             message(4, "sent", 21)])
    got = sorted((r.arm, r.week, r.contacts, r.active, r.share) for r in analytics.arm_retention(spark, root).collect())
    assert got == [("1", 0, 2, 0, 0.0), ("1", 1, 2, 1, 0.5), ("1", 2, 1, 0, 0.0)]


def test_audit_cohorts(spark, land):
    rescue = [(1, "rescate", "52 1", "", *[""] * 11)]
    root = land(roster_sheet=rescue, contact_records=[
        contact("a", ["T1", "other"], {"ext_cl_treatmentarm": "1", "rp_ispregnant": " 1"}),
        contact("b", ["T1", "T3"], {"ext_cl_treatmentarm": "1"}, "+521"), contact("c", ["PREGNANT", "PREGNANT"])])
    got = sorted(tuple(r) for r in cohorts.audit_cohorts(spark, root).collect())
    assert got == [("a", "NOT3", "missing"), ("b", "T1", "unexpected"), ("c", "PREGNANT", "unexpected")]


def test_cohort_membership_history(spark, land):
    root = land(contact_records=[contact("a", g, modified=i) for i, g in enumerate([["x"], ["x", "y"], ["y"], ["x"]])]
                + [contact("a", ["x"])])
    got = sorted((r.group_uuid, (r.valid_from - at().replace(tzinfo=None)).days, r.valid_to and (r.valid_to - at().replace(tzinfo=None)).days)
                 for r in cohorts.cohort_membership_history(spark, root).collect())
    assert got == [("x", 0, 2), ("x", 3, None), ("y", 1, 3)]


def test_close_worklist(spark, land):
    def item(who, due, appt, created="2026-03-15T12:00:00Z"):
        return (who, "+1", created, due, appt, *[""] * 7)

    root = land(processed_contacts=[item("a", "0", "1"), item("a", "1", "0"), item("b", "0", "1"), item("c", "0", "1", "2026-03-15T06:00:00Z")],
                followup_visits=[(1, " a ", "16/03/2026", "01/05/2026", "no", ""), (2, "a", "18/03/2026", "02/05/2026", "03/05/2026", ""),
                                 (3, "b", "14/03/2026", "01/05/2026", "", ""), (4, "", "16/03/2026", "01/05/2026", "", "")])
    day = dt.date
    got = sorted(tuple(r) for r in reports.close_worklist(spark, root).collect())
    assert got == [("a", day(2026, 3, 15), True, True, day(2026, 5, 2), day(2026, 5, 3), day(2026, 3, 18)),
                   ("b", day(2026, 3, 15), True, False, None, None, None)]


def test_adjoining_ranges_share_no_record(spark, sf0001):
    march, april = ("2026-03-01T00:00:00Z", "2026-04-01T00:00:00Z"), ("2026-04-01T00:00:00Z", "2026-05-01T00:00:00Z")
    parts = [exports.export_time_range(spark, sf0001, *r) for r in (march, april)]
    both = exports.export_time_range(spark, sf0001, march[0], april[1])
    assert parts[0].count() and parts[1].count()
    assert sorted(parts[0].union(parts[1]).collect()) == sorted(both.collect())


def test_history_in_time_order(spark, sf0001, tmp_path):
    got = incremental.sort_by_time(spark, sf0001, str(tmp_path / "out")).orderBy("position").collect()
    want = run_steps_frame(spark, sf0001).orderBy("time", "id", "order").select("id", "node", "time").collect()
    assert [r.position for r in got] == list(range(1, len(want) + 1))
    assert [(r.id, r.node, r.time) for r in got] == [tuple(r) for r in want]


def test_pages_without_records_give_an_empty_table(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"results": []}\n{"results": [{"id": 1, "path": []}]}\n')
    assert [(r.id, r.path, r.flow) for r in scan_records(spark, str(tmp_path / "a.json"), schema("flow_runs")).collect()] == [(1, [], None)]
    (tmp_path / "none").mkdir()
    empty = scan_records(spark, str(tmp_path / "none"), schema("flow_runs"))
    assert empty.isEmpty() and empty.columns == schema("flow_runs").names
