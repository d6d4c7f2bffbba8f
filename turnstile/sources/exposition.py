"""Parsing of archived metric pages (``name{label="value",...} value [milliseconds]``) into samples,
with every malformed line sent to a reject table under the first part that is wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK = "[ \\t]*+"
NAME = "[A-Za-z_:][A-Za-z0-9_:]*"
# A label pair. The value is an unrolled loop with possessive quantifiers, which the JVM's engine
# matches without backtracking or deep recursion on long values.
PAIR = rf'([A-Za-z_][A-Za-z0-9_]*+){BLANK}={BLANK}"([^"\\]*+(?:\\[\\"n][^"\\]*+)*+)"'
LABELS = rf'\{{{BLANK}(?:{PAIR}{BLANK}(?:,{BLANK}{PAIR}{BLANK})*+,?{BLANK})?\}}'
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf)"
# Milliseconds of the first and last instants of the years 1 to 9999.
MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def _unescape(v: Column) -> Column:
    """Undo the escapes of a label value; they are escapes of JSON text, too."""
    read = F.from_json(F.concat(F.lit('{"v":"'), v, F.lit('"}')), "v string", {"allowUnquotedControlChars": "true"})
    return F.when(F.instr(v, "\\") > 0, read["v"]).otherwise(v)


def classify_lines(lines: DataFrame, line_col: str = "line", scrape_ts_col: str = "scrape_ts") -> DataFrame:
    """Every line but blank ones and comments with its parse: the input columns plus ``reason``
    (name, labels, value or timestamp, the first part that is wrong; NULL for a good line) and, for
    good lines, ``metric, labels`` (JSON object text, keys sorted, as stored in the samples table),
    ``ts`` (the line's timestamp, else the scrape time) and ``value``."""
    body = F.regexp_replace(F.col(line_col), r"^[ \t]+|[ \t]+$", "")
    rows = lines.withColumn("_body", body).filter((F.col("_body") != "") & ~F.col("_body").startswith("#"))
    after = lambda text, part: F.regexp_replace(F.substring(text, F.length(part) + 1, F.length(text)), r"^[ \t]+", "")
    rows = rows.withColumn("_name", F.regexp_extract("_body", r"^[^{ \t]*", 0))
    rows = rows.withColumn("_rest", after(F.col("_body"), F.col("_name")))
    rows = rows.withColumn("_labels", F.regexp_extract("_rest", f"(?s)^{LABELS}", 0))
    rows = rows.withColumn("_rest", after(F.col("_rest"), F.col("_labels")))
    rows = rows.withColumn("_number", F.regexp_extract("_rest", r"^[^ \t]*", 0))
    rows = rows.withColumn("_millis", after(F.col("_rest"), F.col("_number")))
    keys = F.regexp_extract_all("_labels", F.lit(PAIR), 1)
    millis = F.when(F.col("_millis").rlike(r"\A-?[0-9]+\z"), F.col("_millis").try_cast("long"))
    reason = (F.when(~F.col("_name").rlike(rf"\A{NAME}\z"), "name")
              .when(F.col("_rest").startswith("{") & (F.col("_labels") == ""), "labels")
              .when(F.size(keys) != F.size(F.array_distinct(keys)), "labels")
              .when(~F.col("_number").rlike(rf"\A(?:{NUMBER})\z"), "value")
              .when((F.col("_millis") != "") & ~F.coalesce(millis.between(*MILLIS), F.lit(False)), "timestamp"))
    rows = rows.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    # Only good lines build a map, so a repeated label never meets the map's check for them.
    pairs = F.when(ok, F.arrays_zip(keys.alias("k"), F.transform(
        F.regexp_extract_all("_labels", F.lit(PAIR), 2), _unescape).alias("v"))).otherwise(F.array())
    ts = F.when(F.col("_millis") != "", F.timestamp_millis(millis)).otherwise(F.col(scrape_ts_col))
    return rows.select(*lines.columns, "reason", F.when(ok, F.col("_name")).alias("metric"),
                       F.when(ok, F.to_json(F.map_from_entries(F.array_sort(pairs)))).alias("labels"),
                       F.when(ok, ts).alias("ts"), F.when(ok, F.col("_number").try_cast("double")).alias("value"))


SAMPLE_COLUMNS = ["metric", "labels", "ts", "value"]


def parse_lines(lines: DataFrame, line_col: str = "line", scrape_ts_col: str = "scrape_ts") -> tuple[DataFrame, DataFrame]:
    """Split exposition lines into ``(samples, rejects)``: samples as in
    :func:`classify_lines`; rejects keep the line's columns with a ``reason``. Both frames
    recompute the parse; :func:`ingest_lines` parses once."""
    checked = classify_lines(lines, line_col, scrape_ts_col)
    samples = checked.filter(F.col("reason").isNull()).select(*SAMPLE_COLUMNS)
    rejects = checked.filter(F.col("reason").isNotNull()).select(*lines.columns, "reason")
    return samples, rejects


def ingest_lines(lines: DataFrame, root: str, line_col: str = "line",
                 scrape_ts_col: str = "scrape_ts") -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and write samples and rejects together below ``root`` (one
    partition folder per ``kind``), then return ``(samples, rejects)`` read back from it with all columns
    of :func:`classify_lines`."""
    checked = classify_lines(lines, line_col, scrape_ts_col)
    kind = F.when(F.col("reason").isNull(), F.lit("sample")).otherwise(F.lit("reject"))
    checked.withColumn("kind", kind).write.partitionBy("kind").mode("errorifexists").parquet(root)
    stored = lines.sparkSession.read.schema(T.StructType([*checked.schema, T.StructField("kind", T.StringType())])).parquet(root)
    return (stored.filter(F.col("kind") == "sample").drop("kind"),
            stored.filter(F.col("kind") == "reject").drop("kind"))


def render_line(metric: Column, labels_json: Column, value: Column, ts: Column) -> Column:
    """Exposition text of a stored sample (inverse of :func:`parse_lines` for clean rows)."""
    lm = F.from_json(labels_json, "map<string,string>")

    def esc(v: Column) -> Column:
        e = F.regexp_replace(F.regexp_replace(F.regexp_replace(v, r"\\", r"\\\\"), '"', r'\\"'), "\n", r"\\n")
        return F.when(v.rlike('[\\\\"\n]'), e).otherwise(v)

    pairs = F.transform(F.map_entries(lm), lambda e: F.concat(e["key"], F.lit('="'), esc(e["value"]), F.lit('"')))
    text_value = F.when(F.isnan(value), F.lit("NaN")).otherwise(value.cast("string"))
    return F.concat(metric, F.lit("{"), F.array_join(pairs, ","), F.lit("} "), text_value, F.lit(" "),
                    F.unix_millis(ts).cast("string"))
