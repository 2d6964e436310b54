"""Hand-derived cases on small inputs built here, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from runlens.functions import dates as D
from runlens.functions import phones as P
from runlens.functions import text as T
from runlens.operators import changes as X
from runlens.operators.batching import batches, positions
from runlens.operators.runs import run_steps
from runlens.sources.csv import publish_csv
from runlens.plans import analytics, incremental
from runlens.plans.run_steps import run_steps_frame
from runlens.sources.schemas import schema
from runlens.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


# Made-up flow run and definition for the test: nodes are short names.
def _run(spark, flow="flow-a", path=None, values=None):
    path = path if path is not None else [
        ("hi", at(0)), ("ask", at(1)), ("retry", at(10)), ("ask", at(11)), ("retry", at(20)), ("ask", at(21)),
        ("split", at(30)), ("bye", at(31))]
    values = values if values is not None else {
        "age": ("ask", at(29), "34", "numeric"), "ghost": ("nowhere", at(5), "x", None)}
    row = (1, (flow, "Flow A"), ("c-1", "Ana"), True, at(0), at(40), None, None,
           [{"node": n, "time": t} for n, t in path],
           {k: {"node": v[0], "time": v[1], "value": v[2], "category": v[3]} for k, v in values.items()},
           at(50))
    return spark.createDataFrame([row], schema("flow_runs"))


def _defs(spark):
    sets = [("hi", [("reply", '{"spa": "Hola"}')]), ("retry", [("reply", "Again")]), ("bye", [("add_group", None)])]
    doc = [{"metadata": {"uuid": "flow-a", "name": "Flow A", "revision": 1},
            "action_sets": [{"uuid": u, "actions": [{"type": t, "msg": m} for t, m in acts]} for u, acts in sets]}]
    return spark.createDataFrame([("flow-a", at(0), doc)], schema("flow_defs"))


def test_run_steps_worked_example(spark):
    rows = run_steps(_run(spark), _defs(spark)).orderBy("order").collect()
    got = [(r.order, r.node, (r.time - T0.replace(tzinfo=None)).total_seconds(), r.origin, r.label, r.value, r.type, r.text,
            r.mistakes, r.step_time) for r in rows]
    assert got == [
        (1, "hi", 0, "steps", "0", "", "reply", "Hola", 0, 10.0),
        (2, "retry", 10, "steps", "0", "", "reply", "Again", 0, 19.0),
        (3, "ask", 29, "values", "age", "34", None, None, 2, 1.0),
        (4, "split", 30, "steps", "0", "", None, None, 0, 1.0),
        (5, "bye", 31, "steps", "0", "", "add_group", None, 0, None),
    ]
    assert {r.run_time for r in rows} == {31.0}


def test_unknown_flow_keeps_only_answers(spark):
    rows = run_steps(_run(spark, flow="flow-unknown"), _defs(spark)).collect()
    assert [(r.node, r.order, r.origin) for r in rows] == [("ask", 1, "values")]


def test_empty_run_gives_one_header_row(spark):
    rows = run_steps(_run(spark, path=[], values={}), _defs(spark)).collect()
    assert len(rows) == 1 and rows[0].node is None and rows[0].order is None and rows[0].id == 1


def test_mistake_patterns(spark):
    for nodes, expected in [("ABABA", 2), ("AAA", 1), ("ABCA", 0)]:
        path = [(n, at(i)) for i, n in enumerate(nodes)]
        runs = _run(spark, path=path, values={"a": ("A", at(0), "v", None)})
        got = {r.node: r.mistakes for r in run_steps(runs, _defs(spark), keep_unknown_flows=True).collect()}
        assert got["A"] == expected


def test_equal_times_keep_path_order(spark):
    path = [("b", at(5)), ("a", at(5)), ("c", at(1))]
    rows = run_steps(_run(spark, path=path, values={}), _defs(spark), keep_unknown_flows=True).collect()
    assert [r.node for r in sorted(rows, key=lambda r: r.order)] == ["c", "b", "a"]


@pytest.mark.parametrize("n", [0, 1, 100, 101, 250, 1001])
def test_batches_partition_their_input(spark, n):
    members = spark.range(n).select(F.format_string("u%05d", "id").alias("uuid"), F.lit("G").alias("g"))
    cut = batches(members, ["g"], ["uuid"], "uuid").orderBy("batch_no").collect()
    sizes = [r.size for r in cut]
    assert sum(sizes) == n and all(s == 100 for s in sizes[:-1]) and all(0 < s <= 100 for s in sizes)
    flat = [u for r in cut for u in r.contacts]
    assert flat == [f"u{i:05d}" for i in range(n)]


def test_positions_equal_row_number(spark):
    # Made-up groups, one of them holding most rows, spread over many partitions.
    df = spark.range(5000).select((F.when(F.col("id") % 10 < 7, 0).otherwise(F.col("id") % 3)).alias("g"),
                                  (F.col("id") * 7919 % 5003).alias("k")).repartition(13)
    got = positions(df, ["g"], ["k"], partitions=9)
    brute = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert got.join(brute, ["g", "k"]).where(F.col("_pos") != F.col("rn")).count() == 0
    assert got.count() == 5000


def test_field_update_rules(spark):
    rows = spark.createDataFrame(
        [(1, "12", "", "tel:+521"), (2, "", None, "tel:+522"), (3, "0", " ", "tel:+523"), (4, "5", "5", "")],
        "row_no long, age string, other string, urn string")
    got = {r.row_no: r for r in X.field_updates(rows, {"age": "rp_age", "other": "rp_other"}, "urn",
                                                 "15/03/2026").collect()}
    assert set(got) == {1, 3}
    assert got[1].fields == {"rp_age": "12", "rp_datemodified": "15/03/2026"}
    assert got[3].fields == {"rp_age": "0", "rp_other": " ", "rp_datemodified": "15/03/2026"}
    assert got[1].urns == ["tel:+521"]


def test_phone_date_and_text_cases(spark):
    df = spark.createDataFrame([("55 1234 5678", "a punto", "a\r,\nb", "Clínica ÁÑ $5 1ª"),
                                ("   ", "06/05/2016 aprox", "x\ny", "É ü º")],
                               "phone string, d string, t string, c string")
    rows = df.select(P.normalize_phone("phone", P.TEL_52).alias("p"), D.blank_bad_date("d").alias("d"),
                     T.scrub_text("t").alias("t"), T.fold_accents("c").alias("c")).collect()
    assert [tuple(r) for r in rows] == [("tel:+525512345678", "", "ab", "Clinica an 5 1"), ("", "", "x\ny", "e ü º")]


def test_local_day_bounds_are_strict(spark):
    start, end = D.local_day_bounds("06/05/2016")
    times = ["2016-05-06T06:00:00Z", "2016-05-06T06:00:01Z", "2016-05-07T05:59:59Z", "2016-05-07T06:00:00Z"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp").alias("t"))
    kept = [r.t for r in df.where((F.col("t") > start) & (F.col("t") < end)).orderBy("t").collect()]
    assert len(kept) == 2


def test_localize_and_printable(spark):
    df = spark.createDataFrame([('{"spa": "Hola", "eng": "Hi"}',), ("spa plain",), ('{"eng": "Hi"}',),
                                ('{"spa": 5}',), (None,)], "m string")
    got = [r.t for r in df.select(T.localize_text("m").alias("t")).collect()]
    assert got == ["Hola", "spa plain", '{"eng": "Hi"}', '{"spa": 5}', None]
    ascii_ = spark.createDataFrame([("a\r\né😀b",), (None,)], "t string").select(
        T.to_printable_ascii("t").alias("t")).collect()
    assert [r.t for r in ascii_] == ["a   " + " b", ""]


def test_unicode_strip(spark):
    df = spark.createDataFrame([("  Ana  Ruiz\t\n",), (None,)], "n string")
    assert [r.n for r in df.select(T.blank_and_strip("n").alias("n")).collect()] == ["Ana  Ruiz", ""]


def test_csv_round_trip_is_exact(spark, tmp_path):
    # Made-up rows with quotes, delimiters, CR LF, blanks and nulls.
    df = spark.createDataFrame([(1, "", None, 'a "q", b\r\nc', at(0.000123)), (2, None, "x", "  pad  ", None)],
                               "id int, a string, b string, c string, t timestamp")
    back = publish_csv(df, str(tmp_path / "out"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_reformat_dates(spark):
    df = spark.createDataFrame([("5/3/2026",), ("31/02/2026",), ("06/05/2016 aprox",), ("",)], "d string")
    got = [r.x for r in df.select(F.date_format(D.parse_dmy("d"), "yyyy-MM-dd").alias("x")).collect()]
    assert got == ["2026-03-05", None, None, None]


def test_dates_and_cells_that_nearly_match(spark, tmp_path):
    # Made-up cells: a date before a line break, and control characters alone in a cell.
    df = spark.createDataFrame([("06/05/2016\n",), ("\u0001",)], "d string")
    assert [r[0] for r in df.select(D.parse_dmy("d")).collect()] == [None, None]
    assert sorted(publish_csv(df, str(tmp_path / "out")).collect()) == sorted(df.collect())


def test_only_needed_columns_are_shuffled(spark, sf0001):
    plan = analytics.flow_daily_activity(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.rindex("Exchange hashpartitioning(id"):]
    assert "max_by(struct(flow_uuid" in before_shuffle and "values, values" not in before_shuffle


def test_definitions_are_broadcast(spark, sf0001):
    plan = run_steps_frame(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_catch_up_exports_late_runs_and_resumes(spark, sf0001, tmp_path):
    root, store = str(tmp_path / "landed"), str(tmp_path / "store")
    landed = read_table(spark, sf0001, "flow_runs").sort("fetched_on", "id").coalesce(1)
    read_table(spark, sf0001, "flow_defs").write.parquet(f"{root}/flow_defs.parquet")
    half = landed.approxQuantile("id", [0.5], 0)[0]
    landed.where(F.col("id") <= half).write.parquet(f"{root}/flow_runs.parquet")
    incremental.catch_up(spark, root, store, max_jobs=1)
    incremental.catch_up(spark, root, store)
    landed.where(F.col("id") > half).write.mode("append").parquet(f"{root}/flow_runs.parquet")
    incremental.catch_up(spark, root, store, max_jobs=1)
    incremental.catch_up(spark, root, store)
    got = incremental.exported_steps(spark, store).drop("slice_no")
    want = run_steps_frame(spark, root).select(*got.columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_repeated_load_changes_nothing(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    steps = run_steps_frame(spark, sf0001)
    incremental.write_history(steps.where("time < '2026-04-01'"), store)
    once = incremental.append_past_mark(steps, store, load=1).count()
    assert incremental.append_past_mark(steps, store, load=1).count() == once
    assert incremental.append_past_mark(steps, store).count() == once
