"""Allow and block decisions for URLs.

Rules on hosts and paths come first. URLs that no rule fits are judged by gradient-boosted trees
over lexical features, trained on the URLs that a rule has labelled.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "host_length", "depth", "labels", "digit_ratio", "hyphens", "entropy", "parameters",
            "suffix_urls", "suffix_blocked"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://`` or for null."""
    mark = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls. A rule is a host with a path prefix;
    it fits the host itself and all its subdomains."""
    name = verdict = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        name = F.when(fits, rule) if name is None else name.when(fits, rule)
        verdict = F.when(fits, rules[rule]) if verdict is None else verdict.when(fits, rules[rule])
    none = F.lit(None).cast("string")
    return (none, none) if name is None else (name, verdict)


def entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    bits = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: total - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))
    return F.when(size > 0, bits).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path, verdict) with the FEATURES. The suffix is the last label of the
    host; its statistics are how many URLs end in it and which share of the labelled ones is
    blocked, drawn towards one half while there are few."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    rows = urls.withColumns({
        "length": F.length(url), "host_length": F.length("host"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
        "labels": F.size(F.split("host", r"\.")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "hyphens": F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit(""))), "entropy": entropy(url),
        "parameters": F.when(query != "", F.size(F.split(query, "&"))).otherwise(0),
        "suffix": F.substring_index("host", ".", -1)})
    blocked = F.count(F.when(F.col("verdict") == "block", 1))
    suffixes = rows.groupBy("suffix").agg(F.log1p(F.count("*")).alias("suffix_urls"),
                                          ((blocked + 5) / (F.count("verdict") + 10)).alias("suffix_blocked"))
    return rows.join(suffixes, "suffix")


def filter_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url",
                max_training_urls: int = 50_000) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) of every URL.

    The trees learn from at most about ``max_training_urls`` of the URLs that a rule fits, chosen by
    hash: half of them for each verdict, and what one lacks goes to the other. Each is weighted by the
    URLs it stands for. ``score`` is their probability of block. Where the rules label none or only one way, there is
    nothing to learn: all other URLs are then allowed with score 0. A null URL counts as empty,
    repeated rows are judged alike, and further columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url")).withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        lexical_features(urls.withColumns({"rule": rule, "verdict": verdict})))
    labelled = urls.select("url", verdict.alias("verdict")).where("verdict IS NOT NULL")
    counts = {r["verdict"]: r["count"] for r in labelled.groupBy("verdict").count().collect()}
    if len(counts) == 2:
        few = min(*counts.values(), max_training_urls // 2)
        shares = {v: min(1.0, (max_training_urls - few) / n) for v, n in counts.items()}
        share = F.when(F.col("verdict") == "block", shares["block"]).otherwise(shares["allow"])
        chosen = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share * 1_000_000
        training = rows.where(F.col("verdict").isNotNull() & chosen).select(
            "features", (F.col("verdict") == "block").cast("double").alias("label"), (1 / share).alias("weight"))
        model = GBTClassifier(maxIter=20, maxDepth=4, seed=7, weightCol="weight").fit(training)
        rows = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("score", F.lit(0.0))
    judged = F.coalesce("verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow"))
    return rows.select(F.col("key").alias(key), "host", "path", "rule", "score", judged.alias("verdict"))
