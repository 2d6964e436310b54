"""From nested flow runs to ordered, labelled steps.

A run is one contact's pass through a flow: a header, the ordered ``path`` of
node visits and the ``values`` map of answers keyed by label. A step is one
*distinct* node of a run: an answer step ('values') when an answer names the
node, otherwise a plain step ('steps') labelled from the flow definition.

Plan shape: :func:`latest_runs` is the only shuffle (hash on run ``id``,
combined map-side). :func:`node_groups` then packs each run's visits and
answers into one array, explodes it once and groups by ``(id, node)``; that
grouping, the windows over ``id`` and the final filter all reuse the hash
partitioning on ``id``. The definition lookups are catalogue-sized and are
broadcast after a size check, so the whole export reads the runs once and
shuffles them once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.dates import seconds_between
from runlens.functions.text import localize_text
from runlens.operators.versions import latest_versions

HEADER_COLUMNS = [
    "id", "flow_uuid", "flow_name", "contact_uuid", "contact_name", "responded",
    "created_on", "modified_on", "exited_on", "exit_type",
]
STEP_COLUMNS = [
    "node", "time", "origin", "label", "category", "value", "type", "text", "mistakes",
    "order", "step_time", "run_time",
]

ORIGIN_ANSWER = "values"
ORIGIN_PLAIN = "steps"
PLAIN_LABEL = "0"


def latest_runs(runs: DataFrame, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """Current version of each run id (greatest modified_on, then fetched_on)."""
    return latest_versions(runs, "id", columns=columns)


def header_struct() -> Column:
    """The eight run attributes of the export, flow and contact expanded one level."""
    return F.struct(
        F.col("flow.uuid").alias("flow_uuid"), F.col("flow.name").alias("flow_name"),
        F.col("contact.uuid").alias("contact_uuid"), F.col("contact.name").alias("contact_name"),
        "responded", "created_on", "modified_on", "exited_on", "exit_type", "fetched_on")


def visits(latest: DataFrame) -> DataFrame:
    """One row per path element: 0-based ``pos``, ``node`` and ``time``, in path order."""
    return latest.select("id", F.posexplode("path").alias("pos", "visit")).select(
        "id", F.col("pos").cast("int").alias("pos"),
        F.col("visit.node").alias("node"), F.col("visit.time").alias("time"))


def _entries(latest: DataFrame) -> Column:
    """Visits and answers of a run as one array of uniform entries.

    A visit carries ``pos`` and ``rep`` (the node recurs two positions later:
    ask, retry, ask); an answer carries ``label``, ``value`` and ``category``.
    """
    path_nodes = F.col("path.node")
    visit = F.transform("path", lambda v, i: F.struct(
        v["node"].alias("node"), v["time"].alias("time"), i.alias("pos"),
        (F.get(path_nodes, i + 2) == v["node"]).alias("rep"),
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("string").alias("category")))
    answer = F.transform(F.map_entries("values"), lambda e: F.struct(
        e["value"]["node"].alias("node"), e["value"]["time"].alias("time"),
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("boolean").alias("rep"),
        e["key"].alias("label"), e["value"]["value"].alias("value"),
        e["value"]["category"].alias("category")))
    return F.concat(visit, answer)


def node_groups(latest: DataFrame, header: Column | None = None) -> DataFrame:
    """One row per (run, node) seen in its path or named by one of its answers.

    Visit side: ``visits`` (occurrences in path), ``time``/``pos`` of the
    earliest visit (smallest position on equal times), ``first_pos`` (first
    position in path order) and ``repeats`` (positions i with the node again at
    i + 2). Answer side: ``answered`` and the answer with the greatest
    (time, label). A run with neither visits nor answers keeps one row with a
    null node, so every run is still present. ``h`` holds the run header, or the struct ``header``.
    """
    header = header_struct() if header is None else header
    exploded = latest.select("id", header.alias("h"), F.explode_outer(_entries(latest)).alias("e"))
    is_visit = F.col("e.pos").isNotNull()
    is_answer = F.col("e.label").isNotNull()
    grouped = exploded.groupBy("id", F.col("e.node").alias("node")).agg(
        F.any_value("h").alias("h"),
        F.count("e.pos").cast("int").alias("visits"),
        F.min(F.when(is_visit, F.struct(F.col("e.time").alias("time"), F.col("e.pos").alias("pos"))))
        .alias("first"),
        F.min("e.pos").alias("first_pos"),
        F.count_if(F.col("e.rep")).cast("int").alias("repeats"),
        F.max_by(F.struct(F.col("e.label").alias("label"), F.col("e.time").alias("time"),
                          F.col("e.value").alias("value"), F.col("e.category").alias("category")),
                 F.when(is_answer, F.struct(F.col("e.time"), F.col("e.label")))).alias("answer"))
    return grouped.select(
        "id", "node", "h", "visits", F.col("first.time").alias("time"), F.col("first.pos").alias("pos"),
        "first_pos", "repeats", F.col("answer").isNotNull().alias("answered"), "answer")


def first_visits(groups: DataFrame) -> DataFrame:
    """Each distinct path node of a run with its earliest visit and visit count."""
    return groups.where(F.col("visits") > 0).select("id", "node", "time", "pos", "visits")


def answers(groups: DataFrame) -> DataFrame:
    """One answer per (run, node named by an answer), on the path or not."""
    return groups.where("answered").select(
        "id", "node", "answer.label", "answer.time", "answer.value", "answer.category")


def count_mistakes(groups: DataFrame) -> DataFrame:
    """Mistakes of answered nodes on the path: the ask, retry, ask pattern."""
    return groups.where((F.col("visits") > 0) & F.col("answered")).select(
        "id", "node", F.col("repeats").alias("mistakes"))


def classify_steps(groups: DataFrame) -> DataFrame:
    """Each distinct path node as an answer step or a plain step.

    Answers whose node is not on the path give no row. Keeps ``h`` and
    ``first_pos`` for labelling and ordering.
    """
    answered = F.col("answered")
    return groups.where(F.col("visits") > 0).select(
        "id", "node", "h",
        F.when(answered, F.lit(ORIGIN_ANSWER)).otherwise(F.lit(ORIGIN_PLAIN)).alias("origin"),
        F.when(answered, F.col("answer.label")).otherwise(F.lit(PLAIN_LABEL)).alias("label"),
        F.when(answered, F.col("answer.time")).otherwise(F.col("time")).alias("time"),
        F.when(answered, F.col("answer.value")).alias("value"),
        F.when(answered, F.col("answer.category")).alias("category"),
        F.when(answered, F.col("repeats")).otherwise(F.lit(0)).cast("int").alias("mistakes"),
        "first_pos")


def flow_nodes(defs: DataFrame) -> DataFrame:
    """Node lookup of flow definitions: the first action of each action set.

    One row per (flow_uuid, node) where flow_uuid is an element's
    ``metadata.uuid``. When a node is listed more than once, the newest
    document wins, then the first position in the lists. ``msg`` stays raw text.
    """
    flows = defs.select("fetched_on", F.posexplode("flows").alias("flow_pos", "flow"))
    sets = flows.select(
        "fetched_on", "flow_pos", F.col("flow.metadata.uuid").alias("flow_uuid"),
        F.posexplode("flow.action_sets").alias("set_pos", "action_set"))
    first_action = F.get(F.col("action_set.actions"), 0)
    nodes = sets.select(
        "flow_uuid", F.col("action_set.uuid").alias("node"),
        F.struct(first_action.getField("type").alias("type"),
                 first_action.getField("msg").alias("msg")).alias("action"),
        F.struct((-F.unix_micros("fetched_on")).alias("newest"), "flow_pos", "set_pos").alias("rank"))
    best = nodes.groupBy("flow_uuid", "node").agg(F.min_by("action", "rank").alias("action"))
    return best.select("flow_uuid", "node", "action.type", "action.msg")


def defined_flows(defs: DataFrame) -> DataFrame:
    """Distinct flow uuids that some definition document describes."""
    return (defs.select(F.explode("flows.metadata.uuid").alias("flow_uuid"))
            .where(F.col("flow_uuid").isNotNull()).distinct())


def localized_nodes(nodes: DataFrame, language: str = "spa") -> DataFrame:
    return nodes.select("flow_uuid", "node", "type", localize_text("msg", language).alias("text"))


def definition_lookup(defs: DataFrame, language: str = "spa") -> DataFrame:
    """(flow_uuid, node) -> type, localized text, plus one row per defined flow.

    Rows with a null node only mark the flow as defined. The table grows with
    the flow catalogue, not with the runs, so the planner's size check broadcasts it.
    """
    nodes = localized_nodes(flow_nodes(defs), language).select(
        "flow_uuid", "node", F.col("type").alias("n_type"), F.col("text").alias("n_text"))
    return nodes


def labelled_steps(groups: DataFrame, defs: DataFrame, language: str = "spa",
                   keep_unknown_flows: bool = False) -> DataFrame:
    """Classified steps with type and text on plain steps, and a ``kept`` flag.

    Plain steps of a flow that no definition describes are not kept unless
    ``keep_unknown_flows``; answer steps are always kept. Every run keeps at
    least its rows here, including the null-node row of an empty run.
    """
    lookup = definition_lookup(defs, language)
    known = defined_flows(defs).withColumn("known", F.lit(True))
    answered = F.col("answered")
    on_path = F.col("visits") > 0
    steps = groups.select(
        "id", "node", "h", F.col("h.flow_uuid").alias("flow_uuid"), on_path.alias("on_path"),
        F.when(answered, F.lit(ORIGIN_ANSWER)).otherwise(F.lit(ORIGIN_PLAIN)).alias("origin"),
        F.when(answered, F.col("answer.label")).otherwise(F.lit(PLAIN_LABEL)).alias("label"),
        F.when(answered, F.col("answer.time")).otherwise(F.col("time")).alias("time"),
        F.when(answered, F.col("answer.value")).alias("value"),
        F.when(answered, F.col("answer.category")).alias("category"),
        F.when(answered, F.col("repeats")).otherwise(F.lit(0)).cast("int").alias("mistakes"),
        "first_pos")
    steps = steps.join(lookup, ["flow_uuid", "node"], "left").join(known, "flow_uuid", "left")
    plain = F.col("origin") == F.lit(ORIGIN_PLAIN)
    defined = F.lit(True) if keep_unknown_flows else F.coalesce(F.col("known"), F.lit(False))
    return steps.select(
        "id", "node", "h", "origin", "label", "time", "value", "category", "mistakes", "first_pos",
        F.when(plain, F.col("n_type")).alias("type"),
        F.when(plain, F.col("n_text")).alias("text"),
        (F.col("on_path") & (~plain | defined)).alias("kept"))


def sequence_steps(labelled: DataFrame) -> DataFrame:
    """Order kept steps 1..n per run by (time, first path position); add durations.

    ``step_time`` is the time to the next kept step in seconds (null for the
    last); ``run_time`` is last minus first. Rows that are not kept sort after
    the kept ones and get nulls.
    """
    kept = F.col("kept")
    ordered = Window.partitionBy("id").orderBy(kept.desc(), "time", "first_pos")
    whole_run = Window.partitionBy("id")
    next_kept = F.lead(kept).over(ordered)
    kept_time = F.when(kept, F.col("time"))
    rank = F.row_number().over(ordered)
    return labelled.select(
        "*",
        rank.alias("_rank"),
        F.when(kept, rank).cast("int").alias("order"),
        F.when(kept & F.coalesce(next_kept, F.lit(False)),
               seconds_between(F.col("time"), F.lead("time").over(ordered))).alias("step_time"),
        seconds_between(F.min(kept_time).over(whole_run), F.max(kept_time).over(whole_run)).alias("run_time"),
        F.max(kept.cast("int")).over(whole_run).alias("_run_has_steps"))


def run_steps(runs: DataFrame, defs: DataFrame, language: str = "spa",
              keep_unknown_flows: bool = False, already_latest: bool = False,
              keep_fetched_on: bool = False) -> DataFrame:
    """The run-steps export: one row per kept step, one header-only row per run without.

    ``runs`` holds landed run versions, or one row per id with ``already_latest``.
    ``keep_fetched_on`` adds the version's fetch time, which incremental stores
    use to decide which version of a run is newer.
    """
    latest = runs if already_latest else latest_runs(runs)
    seq = sequence_steps(labelled_steps(node_groups(latest), defs, language, keep_unknown_flows))
    kept = F.col("kept")
    # A run without kept steps is represented by its first row, step columns nulled.
    rows = seq.where(kept | ((F.col("_run_has_steps") == 0) & (F.col("_rank") == 1)))
    step = {
        "node": F.col("node"), "time": F.col("time"), "origin": F.col("origin"), "label": F.col("label"),
        "category": F.col("category"), "value": F.coalesce(F.col("value"), F.lit("")),
        "type": F.col("type"), "text": F.col("text"), "mistakes": F.col("mistakes"),
        "order": F.col("order"), "step_time": F.col("step_time"), "run_time": F.col("run_time"),
    }
    extra = [F.col("h.fetched_on").alias("fetched_on")] if keep_fetched_on else []
    return rows.select(
        "id", *[F.col(f"h.{c}").alias(c) for c in HEADER_COLUMNS[1:]],
        *[F.when(kept, expr).alias(name) for name, expr in step.items()], *extra)
