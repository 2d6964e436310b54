"""Programme analytics over runs and messages.

All are aggregations that Spark combines map-side before shuffling, so the
test contact that holds a tenth of the runs and the busiest flows never
gather on one task. Distinct contacts per flow and month use a mergeable HLL
sketch; step-time quantiles use Spark's streaming quantile summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.dates import MICROS_PER_DAY, local_day, seconds_between, utc_month
from runlens.operators.contacts import latest_contacts
from runlens.operators.messages import FAILURE_STATUSES, latest_messages
from runlens.operators.runs import latest_runs, node_groups
from runlens.plans.run_steps import run_steps_frame
from runlens.sources.tables import read_table

EXIT_TYPES = ("completed", "interrupted", "expired")

# log2 of the HLL sketch's register count: about 0.8% relative error.
HLL_LG_K = 14
# Rank accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return latest_runs(read_table(spark, root, "flow_runs"), [
        F.col("flow.uuid").alias("flow_uuid"), F.col("contact.uuid").alias("contact_uuid"), "responded", "created_on",
        "modified_on", "exit_type", F.size("path").alias("visits"),
        F.get(F.col("path.node"), F.size("path") - 1).alias("last_node")])


def _answer_steps(spark: SparkSession, root: str) -> DataFrame:
    """The answer steps of the run-steps export; they need neither definitions nor an order."""
    runs = latest_runs(read_table(spark, root, "flow_runs"), [F.col("flow.uuid").alias("flow_uuid"), "path", "values"])
    steps = node_groups(runs, F.struct("flow_uuid")).where("visits > 0 AND answered")
    return steps.select("h.flow_uuid", "node", "answer.label", "answer.category", F.col("repeats").alias("mistakes"))


def node_mistake_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per flow and answer node: runs, total mistakes and runs with at least one."""
    return _answer_steps(spark, root).groupBy("flow_uuid", "node").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("mistakes").cast("bigint").alias("total_mistakes"),
        F.count_if(F.col("mistakes") >= 1).alias("runs_with_mistakes"))


def answer_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Answers per flow, label and category (null category is its own group)."""
    return _answer_steps(spark, root).groupBy("flow_uuid", "label", "category").agg(
        F.count(F.lit(1)).alias("answers"))


def flow_completion_summary(spark: SparkSession, root: str) -> DataFrame:
    runs = _runs(spark, root)
    exit_counts = [F.count_if(F.col("exit_type") == F.lit(t)).alias(t) for t in EXIT_TYPES]
    return runs.groupBy("flow_uuid").agg(
        F.count(F.lit(1)).alias("runs"), *exit_counts,
        F.count_if(F.col("exit_type").isNull()).alias("active"),
        F.count_if("responded").alias("responded"),
        F.count_distinct("contact_uuid").alias("contacts"))


def daily_activity(runs: DataFrame) -> DataFrame:
    """Runs per ``day`` and flow, with completions, responses and distinct contacts."""
    return runs.groupBy("day", "flow_uuid").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("exit_type") == F.lit("completed")).alias("completed"),
        F.count_if("responded").alias("responded"),
        F.count_distinct("contact_uuid").alias("contacts"))


def flow_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return daily_activity(_runs(spark, root).withColumn("day", local_day("created_on")))


def step_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of step durations per flow node, with exact counts."""
    steps = run_steps_frame(spark, root).where(F.col("step_time").isNotNull())
    return steps.groupBy("flow_uuid", "node").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("step_time", [0.5, 0.9], QUANTILE_ACCURACY).alias("q")).select(
        "flow_uuid", "node", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_contacts_per_flow(spark: SparkSession, root: str) -> DataFrame:
    """Exact runs and estimated distinct contacts per flow and UTC month.

    The per-group state is an HLL sketch of bounded size, whatever the number
    of contacts; sketches of days or months can be merged later with
    ``hll_union_agg`` instead of rescanning runs.
    """
    runs = _runs(spark, root)
    return runs.groupBy("flow_uuid", utc_month("created_on").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.hll_sketch_estimate(F.hll_sketch_agg("contact_uuid", HLL_LG_K)).alias("contacts"))


def node_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """Where unfinished runs stopped: the last path node of runs that did not complete."""
    runs = _runs(spark, root).where(
        ~F.coalesce(F.col("exit_type") == F.lit("completed"), F.lit(False)) & (F.col("visits") > 0))
    return runs.groupBy("flow_uuid", F.col("last_node").alias("node")).agg(
        F.count(F.lit(1)).alias("runs"))


def message_status_daily(spark: SparkSession, root: str) -> DataFrame:
    messages = latest_messages(read_table(spark, root, "msg_records"), ["created_on", "direction", "status"])
    return messages.groupBy(local_day("created_on").alias("day"), "direction", "status").agg(
        F.count(F.lit(1)).alias("messages"))


def contact_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per contact: runs, completed runs, messages in and out, and last activity.

    Both sides are aggregated per contact before the join, so the join sees
    one row per contact and side.
    """
    runs = _runs(spark, root).groupBy("contact_uuid").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("exit_type") == F.lit("completed")).alias("completed_runs"),
        F.max("modified_on").alias("last_run"))
    messages = latest_messages(read_table(spark, root, "msg_records"), ["contact", "direction", "created_on"]).groupBy(
        F.col("contact.uuid").alias("contact_uuid")).agg(
        F.count_if(F.col("direction") == F.lit("in")).alias("msgs_in"),
        F.count_if(F.col("direction") == F.lit("out")).alias("msgs_out"),
        F.max("created_on").alias("last_msg"))
    joined = runs.join(messages, "contact_uuid", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "contact_uuid", F.coalesce("runs", zero).alias("runs"),
        F.coalesce("completed_runs", zero).alias("completed_runs"),
        F.coalesce("msgs_in", zero).alias("msgs_in"), F.coalesce("msgs_out", zero).alias("msgs_out"),
        F.greatest("last_run", "last_msg").alias("last_activity"))


def flow_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per flow, the share of its runs that reached each node of its newest definition, in definition order."""
    flows = read_table(spark, root, "flow_defs").select(
        "fetched_on", "flow_uuid", F.posexplode("flows").alias("pos", "flow"))
    newest = flows.groupBy(F.col("flow.metadata.uuid").alias("flow_uuid")).agg(F.max_by(
        "flow.action_sets.uuid", F.struct("fetched_on", "flow_uuid", "pos")).alias("nodes"))
    listed = newest.select("flow_uuid", F.posexplode(F.array_distinct(F.array_compact("nodes"))).alias("pos", "node"))
    runs = latest_runs(read_table(spark, root, "flow_runs"), [
        F.col("flow.uuid").alias("flow_uuid"), F.array_distinct(F.array_compact("path.node")).alias("nodes")])
    # The null entry counts the run itself.
    counts = runs.select("flow_uuid", F.explode(F.array_append("nodes", F.lit(None))).alias("node")).groupBy(
        "flow_uuid", "node").agg(F.count(F.lit(1)).alias("n"))
    total = counts.where(F.col("node").isNull()).select("flow_uuid", F.col("n").alias("runs"))
    reached = counts.where(F.col("node").isNotNull()).withColumnRenamed("n", "reached")
    none = F.lit(0).cast("bigint")
    return listed.join(total, "flow_uuid", "left").join(reached, ["flow_uuid", "node"], "left").select(
        "flow_uuid", (F.col("pos") + 1).cast("int").alias("position"), "node", F.coalesce("runs", none).alias("runs"),
        F.coalesce("reached", none).alias("reached"), (F.coalesce("reached", none) / F.col("runs")).alias("share"))


def failed_message_retries(spark: SparkSession, root: str) -> DataFrame:
    """Failures per contact and local day, and how long it took until the contact got a message again."""
    messages = latest_messages(read_table(spark, root, "msg_records"), [
        F.col("contact.uuid").alias("contact_uuid"), "status", "created_on", local_day("created_on").alias("day")])
    messages = messages.where(F.col("contact_uuid").isNotNull())
    failed, delivered = F.col("status").isin(*FAILURE_STATUSES), F.col("status") == "delivered"
    days = messages.where(failed | delivered).groupBy("contact_uuid", "day").agg(
        F.count_if(failed).alias("failed"), F.max(F.when(failed, F.col("created_on"))).alias("last_failed_on"),
        F.min(F.when(delivered, F.col("created_on"))).alias("first_delivered"))
    # Days are few for each contact, however many messages it has.
    later = Window.partitionBy("contact_uuid").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    failures = days.withColumn("next_day", F.min("first_delivered").over(later)).where("failed > 0").drop("first_delivered")
    same_day = messages.where(delivered).join(failures.select("contact_uuid", "day", "last_failed_on"), [
        "contact_uuid", "day"]).where("created_on > last_failed_on").groupBy("contact_uuid", "day").agg(
        F.min("created_on").alias("that_day"))
    found = failures.join(same_day, ["contact_uuid", "day"], "left").withColumn(
        "next_delivered_on", F.coalesce("that_day", "next_day"))
    return found.select("contact_uuid", "day", "failed", "last_failed_on", "next_delivered_on",
                        seconds_between("last_failed_on", "next_delivered_on").alias("seconds_to_delivery"))


def latest_survey_answers(spark: SparkSession, root: str) -> DataFrame:
    """Each contact's latest answer to every question of every flow, and how many runs answered it."""
    runs = latest_runs(read_table(spark, root, "flow_runs"), [
        F.col("contact.uuid").alias("contact_uuid"), F.col("flow.uuid").alias("flow_uuid"), "values"])
    answers = runs.select("id", "contact_uuid", "flow_uuid", F.explode("values").alias("label", "answer"))
    return answers.where(F.col("answer.value").isNotNull()).groupBy("contact_uuid", "flow_uuid", "label").agg(
        F.max_by("answer", F.struct("answer.time", "id")).alias("last"), F.count(F.lit(1)).alias("answers")).select(
        "contact_uuid", "flow_uuid", "label", F.col("last.time").alias("answered_on"), "last.value", "last.category", "answers")


def arm_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per treatment arm and week after joining, how many of its contacts wrote back.

    A week counts for a contact when the messages cover all of it.
    """
    messages = latest_messages(read_table(spark, root, "msg_records"), [
        F.col("contact.uuid").alias("uuid"), "direction", F.unix_micros("created_on").alias("at")])
    first, last = messages.agg(F.min("at"), F.max("at")).first()
    week = F.lit(7 * MICROS_PER_DAY)
    contacts = latest_contacts(read_table(spark, root, "contact_records"), [
        F.try_element_at("fields", F.lit("ext_cl_treatmentarm")).alias("arm"), F.unix_micros("created_on").alias("joined")])
    spans = contacts.where(F.col("arm").isin("1", "2", "3")).select(
        "uuid", "arm", "joined", F.greatest(F.ceil((F.lit(first) - F.col("joined")) / week), F.lit(0)).alias("from_week"),
        (F.floor((F.lit(last) - F.col("joined")) / week) - 1).alias("to_week")).where("from_week <= to_week")
    observed = spans.groupBy("arm", "from_week", "to_week").agg(F.count(F.lit(1)).alias("n")).select(
        "arm", F.explode(F.sequence("from_week", "to_week")).alias("week"), "n").groupBy("arm", "week").agg(
        F.sum("n").alias("contacts"))
    wrote = messages.where("direction = 'in'").join(spans, "uuid").withColumn(
        "week", F.floor((F.col("at") - F.col("joined")) / week)).where("week BETWEEN from_week AND to_week")
    active = wrote.select("uuid", "arm", "week").distinct().groupBy("arm", "week").agg(F.count(F.lit(1)).alias("active"))
    return observed.join(active, ["arm", "week"], "left").fillna(0, ["active"]).select(
        "arm", F.col("week").cast("int").alias("week"), "contacts", "active", (F.col("active") / F.col("contacts")).alias("share"))
