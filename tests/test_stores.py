"""Compacted stores and the index of run ids, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runlens.plans import incremental
from runlens.sources import versioned
from runlens.sources.id_index import loads_that_may_hold, write_id_index
from runlens.sources.schemas import run_steps_schema, simple_schema

SCHEMA = simple_schema("key bigint, version bigint, value string")
NOON = dt.datetime(2026, 3, 1, 12)


def write(spark, store, batch, rows):
    versioned.write_batch(spark.createDataFrame(rows, SCHEMA), store, batch)


def current(spark, store):
    return sorted(tuple(r) for r in versioned.read_current(spark, store, SCHEMA, "key", ["version"]).collect())


def files_read(spark, store):
    return versioned.read_batches(spark, store, SCHEMA).select(F.input_file_name()).distinct().count()


def compact(spark, store, up_to):
    versioned.compact(spark, store, SCHEMA, "key", ["version"], up_to)


def test_compaction_keeps_the_current_rows_in_few_files(spark, tmp_path):
    store, expected = str(tmp_path), {}
    for batch in range(24):
        rows = [(key, batch if key else -batch, f"{batch}-{part}") for key in {batch % 5, 0} for part in range(2)]
        write(spark, store, batch, rows)
        for key in {r[0] for r in rows}:
            if key or not batch:
                expected[key] = [r for r in rows if r[0] == key]
        if batch and batch % 8 == 0:
            compact(spark, store, batch - 1)
            # A batch that is replayed after it, and the compaction repeated, change nothing.
            write(spark, store, batch, rows)
            compact(spark, store, batch - 1)
    want = sorted(r for rows in expected.values() for r in rows)
    assert current(spark, store) == want
    compact(spark, store, 23)
    assert current(spark, store) == want and files_read(spark, store) <= 2


def test_a_stopped_compaction_loses_nothing(spark, tmp_path, monkeypatch):
    store = str(tmp_path)
    for batch in range(3):
        write(spark, store, batch, [(1, batch, "a"), (batch, batch, "b")])
    want = current(spark, store)
    with monkeypatch.context() as stopped:
        stopped.setattr(versioned, "MANIFEST_SCHEMA", "no schema")  # the rows are written, the manifest is not
        with pytest.raises(Exception):
            compact(spark, store, 2)
    assert current(spark, store) == want and versioned.manifest(spark, store) == []
    compact(spark, store, 2)
    assert current(spark, store) == want and files_read(spark, store) == 1


def test_runs_of_similar_size_merge(spark, tmp_path):
    store = str(tmp_path)
    write(spark, store, 0, [(key, 0, "x") for key in range(100)])
    compact(spark, store, 0)
    for batch in range(1, 5):
        write(spark, store, batch, [(1000 + batch, 0, "x")])
        compact(spark, store, batch)
    assert [r.rows for r in versioned.manifest(spark, store)] == [100, 3, 1]
    assert len(current(spark, store)) == 104


def test_index_finds_every_id_and_few_others(spark, tmp_path):
    index = str(tmp_path / "ids")
    for load, ids in enumerate([range(5000), range(5000, 5010), range(0)]):
        write_id_index(spark.range(ids.start, ids.stop), "id", index, load, len(ids))
    found = lambda ids, before=9: {(r.id, r.load) for r in loads_that_may_hold(spark, ids, "id", index, before).collect()}
    assert found(spark.range(0, 5010)) >= {(i, 0) for i in range(5000)} | {(i, 1) for i in range(5000, 5010)}
    assert len(found(spark.range(10_000, 20_000))) < 100
    assert found(spark.range(5000, 5003), 1) == set()
    assert loads_that_may_hold(spark, spark.range(3), "id", str(tmp_path / "none"), 1).isEmpty()


def step(id_, node="n", minute=0):
    names = [f.name for f in run_steps_schema().fields]
    given = {"id": id_, "node": node, "time": None if node is None else NOON + dt.timedelta(minutes=minute)}
    return tuple(given.get(name) for name in names)


def test_an_append_reads_only_loads_that_may_hold_its_runs(spark, tmp_path):
    store = str(tmp_path)
    steps = lambda *rows: spark.createDataFrame(list(rows), run_steps_schema())
    incremental.write_history(steps(step(1), step(2, None)), store)
    for load in range(1, 5):
        incremental.append_past_mark(steps(step(10 * load, minute=load), step(10 * load, minute=0)), store)
    headers = spark.createDataFrame([(2,), (30,), (77,)], "id long")
    seen = incremental.seen_runs(headers, store, 5)
    assert {r.id for r in seen.collect()} == {2, 30}
    opened = {r.load for r in loads_that_may_hold(spark, headers, "id", f"{store}/_ids", 5).collect()}
    assert opened == {0, 3}
    history = incremental.append_past_mark(steps(step(2, None), step(77, None), step(1, minute=3)), store)
    assert sorted((r.id, r.node) for r in history.collect() if r.node is None) == [(2, None), (77, None)]
    assert history.where(F.col("node").isNotNull()).count() == 5
