"""Deciding from a URL alone whether a page is worth fetching.

Rules name a host and the start of a path; of those that fit a URL the longest decides.
The URLs that a rule decides are labelled examples, from which gradient-boosted trees
learn to judge the others by their form: length, depth, shares of digits, entropy of
the characters, parameters, and how often the suffix of the host is blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.stored import stored

#: Labelled URLs that the trees are fitted on at most.
SAMPLE = 20_000


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A to Z lower-cased) and ``path``; both are empty for null and for text without ``://``."""
    after = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (pages.withColumn("host", F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), upper, lower))
            .withColumn("path", F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1))
            .fillna("", ["host", "path"]))


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule (host and start of path, like ``example.net/en/``) that fits ``host`` and ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        found = F.when(fits & F.startswith("path", F.lit(slash + path)), F.lit(rule)).otherwise(found)
    return found


def _share(pattern: str) -> Column:
    return F.regexp_count("_url", F.lit(pattern)) / F.greatest(F.length("_url"), F.lit(1))


def _features() -> dict[str, Column]:
    letters = F.filter(F.split("_url", ""), lambda c: c != "")
    share = lambda c: (F.length("_url") - F.length(F.replace("_url", c))) / F.length("_url")
    return {
        "_length": F.length("_url"), "_host_length": F.length("host"), "_path_length": F.length("path"),
        "_labels": F.regexp_count("host", F.lit(r"\.")), "_depth": F.regexp_count("path", F.lit("/[^/]")),
        "_digits": _share("[0-9]"), "_marks": _share("[^0-9A-Za-z]"),
        "_parameters": F.regexp_count("_url", F.lit("[?&][^=&#]*=")),
        "_fragment": F.contains("_url", F.lit("#")).cast("int"), "_secure": F.startswith("_url", F.lit("https:")).cast("int"),
        "_file": F.rlike("path", F.lit(r"\.[A-Za-z0-9]{1,5}$")).cast("int"),
        "_entropy": F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda e, c: e - share(c) * F.log2(share(c))),
    }


def judge(pages: DataFrame, rules: dict[str, str], sample: int = SAMPLE, trees: int = 20) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of every row of ``pages``.

    ``rules`` gives each rule's verdict. URLs that no rule fits are judged by the trees,
    or allowed when the labelled URLs don't hold both verdicts. A null or malformed URL
    has an empty host and path and is judged the same way; repeated rows get the same
    verdict; other columns are ignored.
    """
    rule = fitting_rule(rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    parts = with_parts(pages.select("page_id", "url")).withColumn("rule", rule)
    parts = parts.withColumn("_label", F.try_element_at(verdicts, "rule") if rules else F.lit(None).cast("string"))
    parts = parts.withColumn("_suffix", F.substring_index("host", ".", -1)).withColumn(
        "_url", F.coalesce("url", F.lit("")))

    labelled = parts.where(F.col("_label").isNotNull()).withColumn("label", (F.col("_label") == "block").cast("double"))
    suffixes = stored(labelled.groupBy("_suffix").agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("_blocked")), "url-suffixes")

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        verdict = F.coalesce("_label", F.lit("allow"))
        return parts.select("page_id", "host", "path", "rule", verdict.alias("verdict"))

    def described(urls: DataFrame) -> DataFrame:
        wide = urls.join(suffixes, "_suffix", "left").fillna(0.5, ["_blocked"]).withColumns(_features())
        return VectorAssembler(inputCols=["_blocked", *_features()], outputCol="features").transform(wide)

    def chosen(label: float) -> DataFrame:
        """Up to half of the sample, weighted to stand for all URLs with this label."""
        some = labelled.where(F.col("label") == label).orderBy(F.xxhash64("page_id", "_url")).limit(sample // 2)
        return some.withColumn("weight", F.lit(max(1.0, sizes[label] / (sample // 2))))

    examples = stored(described(chosen(0.0).union(chosen(1.0))).select("label", "weight", "features"), "url-examples")
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=7, weightCol="weight").fit(examples)
    blocked = vector_to_array("probability")[1] >= 0.5
    verdict = F.coalesce("_label", F.when(blocked, "block").otherwise("allow"))
    return model.transform(described(parts)).select("page_id", "host", "path", "rule", verdict.alias("verdict"))
