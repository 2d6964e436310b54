"""Incremental loads of the run-steps history.

* :func:`append_new_runs` appends only steps past the stored high-water mark;
  the mark and an index of run ids are kept next to the history, so a load never
  rescans or rewrites it.
* :func:`upsert_runs` replaces every step of a run by its newest version,
  using a versioned batch store (replays are no-ops).
* :func:`append_table` appends a batch to a day-partitioned history, aligned
  to the stored schema by column name.
* :func:`catch_up_runs_by_day` exports the history slice by slice and resumes
  after the last completed slice.

The split of landed rows into an earlier history and a later batch is by
``fetched_on``: rows landed before the cut were loaded before, the others
arrive now.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from runlens.functions.dates import ts, utc_day
from runlens.operators.runs import STEP_COLUMNS, HEADER_COLUMNS, latest_runs, run_steps
from runlens.plans.tables import SLICE_BASE, SLICE_NOW, slice_number
from runlens.session import fresh_dir, path_exists
from runlens.sources.id_index import loads_that_may_hold, write_id_index
from runlens.sources.schemas import run_steps_schema
from runlens.sources.sinks import align, write_table
from runlens.sources.tables import read_table
from runlens.sources.versioned import read_current, write_batch

DEFAULT_CUT = "2026-04-01T00:00:00Z"
STEP_ORDER = [*HEADER_COLUMNS, *STEP_COLUMNS]
STEP_TYPES = {f.name: f.dataType.simpleString() for f in run_steps_schema().fields}


def landed_before(spark: SparkSession, root: str, cut: str) -> DataFrame:
    return read_table(spark, root, "flow_runs").where(F.col("fetched_on") < ts(cut))


def landed_since(spark: SparkSession, root: str, cut: str) -> DataFrame:
    return read_table(spark, root, "flow_runs").where(F.col("fetched_on") >= ts(cut))


def _steps(spark: SparkSession, root: str, runs: DataFrame, keep_fetched_on: bool = False) -> DataFrame:
    return run_steps(runs, read_table(spark, root, "flow_defs"), keep_fetched_on=keep_fetched_on)


# -- append past the high-water mark ----------------------------------------------------------

MARK_SCHEMA = "load long, mark timestamp"


def _write_load(steps: DataFrame, store: str, load: int, before) -> None:
    """Write one load's steps to its own folder, then its index of run ids and the mark it leaves; a retry overwrites all."""
    spark = steps.sparkSession
    path = f"{store}/steps/load={load}"
    steps.write.mode("overwrite").parquet(path)
    written = spark.read.schema(run_steps_schema()).parquet(path)
    latest, runs = written.agg(F.max("time"), F.approx_count_distinct("id")).first()
    write_id_index(written, "id", f"{store}/_ids", load, runs)
    mark = max((t for t in (before, latest) if t is not None), default=None)
    spark.createDataFrame([(load, mark)], MARK_SCHEMA).write.mode("overwrite").parquet(f"{store}/_mark/of={load}")


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """The steps of all loads."""
    return spark.read.schema(run_steps_schema()).parquet(f"{store}/steps").select(*STEP_ORDER)


def write_history(steps: DataFrame, store: str) -> None:
    """Start a history at ``store``: the steps and their high-water mark."""
    _write_load(steps, store, 0, None)


def seen_runs(runs: DataFrame, store: str, load: int) -> DataFrame:
    """Those of the ``runs`` (``id``) that a load before number ``load`` brought.

    Only loads whose index has one of the runs are read, and of them only the run ids.
    """
    spark = runs.sparkSession
    hits = loads_that_may_hold(spark, runs.select("id").distinct(), "id", f"{store}/_ids", load)
    loads = [r.load for r in hits.select("load").distinct().collect()]
    steps = spark.read.schema("id long, load long").parquet(f"{store}/steps").where(F.col("load").isin(loads))
    return steps.join(hits, ["id", "load"], "left_semi").select("id").distinct()


def append_past_mark(batch: DataFrame, store: str, load: int | None = None) -> DataFrame:
    """Append the batch's steps newer than the stored mark, plus header-only rows of unseen runs.

    Steps at the mark itself are dropped. The history is appended to, never rewritten or read
    as a whole: the mark is stored, and :func:`seen_runs` finds the runs that are known. ``load``
    numbers the load (by default the next one); repeating it gives the same history.
    """
    spark = batch.sparkSession
    marks = spark.read.schema(MARK_SCHEMA).parquet(f"{store}/_mark")
    if load is None:
        load = marks.agg(F.max("load")).first()[0] + 1
    mark = marks.where(F.col("load") == load - 1).first()["mark"]
    newer = F.col("time") > F.lit(mark) if mark is not None else F.col("time").isNotNull()
    # Written once, as they are read three times below.
    rows = write_table(align(batch, STEP_ORDER, STEP_TYPES).where(newer | F.col("node").isNull()), fresh_dir(spark, "append_rows"))
    headers = rows.where(F.col("node").isNull())
    unseen = headers.join(seen_runs(headers, store, load), "id", "left_anti").select(*STEP_ORDER)
    _write_load(rows.where(newer).unionByName(unseen), store, load, mark)
    return read_history(spark, store)


def append_new_runs(spark: SparkSession, root: str, cut: str = DEFAULT_CUT, out: str | None = None) -> DataFrame:
    store = out or fresh_dir(spark, "append_new_runs")
    write_history(_steps(spark, root, landed_before(spark, root, cut)), store)
    return append_past_mark(_steps(spark, root, landed_since(spark, root, cut)), store)


# -- upserts ----------------------------------------------------------------------------------

VERSIONED_SCHEMA = StructType([*run_steps_schema().fields, StructField("fetched_on", TimestampType())])
RUN_VERSION = ("modified_on", "fetched_on")


def merge_runs(runs: DataFrame, defs: DataFrame, store: str, batch_id: int) -> None:
    """Merge landed run versions into the store as batch ``batch_id`` (idempotent per batch)."""
    write_batch(run_steps(runs, defs, keep_fetched_on=True), store, batch_id)


def current_steps(spark: SparkSession, store: str) -> DataFrame:
    """Run steps of the newest version of every run in the store."""
    return read_current(spark, store, VERSIONED_SCHEMA, "id", RUN_VERSION).select(*STEP_ORDER)


def upsert_runs(spark: SparkSession, root: str, cut: str = DEFAULT_CUT, out: str | None = None) -> DataFrame:
    store = out or fresh_dir(spark, "upsert_runs")
    defs = read_table(spark, root, "flow_defs")
    merge_runs(landed_before(spark, root, cut), defs, store, 0)
    merge_runs(landed_since(spark, root, cut), defs, store, 1)
    return current_steps(spark, store)


# -- day-partitioned appends ------------------------------------------------------------------

DAY_SCHEMA = StructType([*run_steps_schema().fields, StructField("load", LongType()), StructField("day", DateType())])
#: Most files that a load writes for one day; a busy day is spread over so many tasks.
DAY_FILES = 8


def append_steps(batch: DataFrame, store: str, load: int) -> None:
    """Append a batch to the day-partitioned history as load number ``load``; repeating a load replaces it.

    Columns are matched by name. An empty batch leaves an empty folder.
    """
    rows = align(batch, STEP_ORDER, STEP_TYPES).withColumn("day", utc_day("time"))
    spread = rows.repartition("day", F.pmod(F.xxhash64("id"), F.lit(DAY_FILES)))
    spread.write.mode("overwrite").partitionBy("day").parquet(f"{store}/load={load}")


def append_table(spark: SparkSession, root: str, cut: str = DEFAULT_CUT, out: str | None = None) -> DataFrame:
    store = out or fresh_dir(spark, "append_table")
    append_steps(_steps(spark, root, landed_before(spark, root, cut)), store, 0)
    batch = _steps(spark, root, landed_since(spark, root, cut))
    append_steps(batch.select(*reversed(batch.columns)), store, 1)
    return spark.read.schema(DAY_SCHEMA).parquet(store).select(*STEP_ORDER, "day")


# -- slice-by-slice catch-up ------------------------------------------------------------------

SLICE_SCHEMA = StructType([*run_steps_schema().fields, StructField("slice_no", LongType())])
PROGRESS_SCHEMA = "job long, slice_no long, runs long, versions long"


def _exported_slices(spark: SparkSession, store: str) -> DataFrame:
    """What the last job that wrote each slice found in it."""
    if not path_exists(spark, f"{store}/_progress"):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    jobs = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{store}/_progress")
    return jobs.groupBy("slice_no").agg(F.max(F.struct("job", "runs", "versions")).alias("last")).select("slice_no", "last.*")


def _slice_steps(latest: DataFrame, defs: DataFrame, first: int, last: int) -> DataFrame:
    """Steps of the latest runs in some slices; runs are dealt out by id while they are nested, as their steps take several times the room."""
    runs = latest.where(F.col("slice_no").between(first, last)).drop("slice_no").repartition("id")
    return run_steps(runs, defs, already_latest=True)


def catch_up(spark: SparkSession, root: str, store: str, base: str = SLICE_BASE, now: str = SLICE_NOW,
             slices_per_job: int = 64, max_jobs: int | None = None) -> int:
    """Export the slices that aren't exported yet as they now are, in increasing order; return the last done.

    A slice is done when its runs and their versions are those it was exported with. So the
    job resumes after the last completed slice after a stop, and a run that lands late, or
    moves to another slice with a later version, has both slices exported again. The
    runs of the slices to do are written once to a work folder, which is removed at the end;
    each job overwrites the partitions of up to ``slices_per_job`` slices and records them.
    """
    exported = _exported_slices(spark, store)
    landed = read_table(spark, root, "flow_runs")
    versions = latest_runs(landed, ["modified_on", "fetched_on"]).withColumn(
        "slice_no", slice_number(F.col("modified_on"), base, now))
    present = versions.groupBy("slice_no").agg(F.count("*").alias("now_runs"), F.bit_xor(
        F.xxhash64("id", "modified_on", "fetched_on")).alias("now_versions"))
    changed = present.join(exported, "slice_no", "full_outer").where(
        ~(F.col("runs").eqNullSafe(F.coalesce("now_runs", F.lit(0)))
          & F.col("versions").eqNullSafe(F.coalesce("now_versions", F.lit(0)))))
    # One row for each day.
    todo = sorted((r.slice_no, r.now_runs or 0, r.now_versions or 0) for r in changed.collect())
    last = exported.agg(F.max("job"), F.max("slice_no")).first()
    job, done = (-1 if last[0] is None else last[0]), (-1 if last[1] is None else last[1])
    if not todo:
        return done
    staged = f"{store}/_work/{uuid.uuid4().hex}"
    days = spark.createDataFrame([(t[0],) for t in todo], "slice_no long")
    latest_runs(landed).withColumn("slice_no", slice_number(F.col("modified_on"), base, now)).join(
        days, "slice_no", "left_semi").write.parquet(staged)
    latest, defs = spark.read.parquet(staged), read_table(spark, root, "flow_defs")
    for start in list(range(0, len(todo), slices_per_job))[:max_jobs]:
        chunk = todo[start:start + slices_per_job]
        steps = _slice_steps(latest, defs, chunk[0][0], chunk[-1][0])
        tagged = steps.withColumn("slice_no", slice_number(F.col("modified_on"), base, now))
        (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slice_no").parquet(f"{store}/steps"))
        job += 1
        spark.createDataFrame([(job, *t) for t in chunk], PROGRESS_SCHEMA).write.mode("append").parquet(
            f"{store}/_progress")
        done = chunk[-1][0]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return done


def exported_steps(spark: SparkSession, store: str) -> DataFrame:
    """The exported history; slices that have lost all their runs since don't count."""
    filled = _exported_slices(spark, store).where("runs > 0").select("slice_no")
    steps = spark.read.schema(SLICE_SCHEMA).parquet(f"{store}/steps")
    return steps.join(filled, "slice_no", "left_semi").select(*STEP_ORDER, "slice_no")


def catch_up_runs_by_day(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = out or fresh_dir(spark, "catch_up_runs_by_day")
    catch_up(spark, root, store)
    return exported_steps(spark, store)


# -- history in time order --------------------------------------------------------------------

def sort_by_time(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the run-steps history in time order and return each row's position in it.

    Every file covers a range of times of its own, so that a filter on time skips the others.
    Positions follow from the order of files and of rows in them, without another shuffle.
    """
    out = out or fresh_dir(spark, "sort_by_time")
    order = ["time", "id", "order"]
    steps = _steps(spark, root, read_table(spark, root, "flow_runs"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.mode("overwrite").option(
        "maxRecordsPerFile", 0).parquet(out)
    rows = spark.read.schema(run_steps_schema()).parquet(out).select(
        "id", "node", "time", F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int").alias("part"),
        F.col("_metadata.row_index").alias("row"))
    # One row for each file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(files), "part").select((F.col("before") + F.col("row") + 1).alias("position"), "id", "node", "time")
