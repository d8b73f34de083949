"""Secret scan that links the parts of credentials, in built-in expressions only.

Three kinds of secrets are strong enough to report alone: assignments to secret-like names, access
key identifiers, and long hexadecimal strings.  User names, long mixed strings and addresses are weak:
they are reported only where complementary parts lie within the same scope of the text.  Running ends
and starts over the sorted parts of a document tell this, so parts are never paired one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Farthest distance, in code points, from the end of a part to the start of another that belongs to it.
SCOPE = 200

# Kind, pattern, and what it is part of: an identifier, a secret or an endpoint.
STRONG = [
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "secret"),
    ("access", r"(AKIA[A-Z0-9]{12,})", "identifier"),
    ("hex", r"([0-9a-f]{32,})", "secret"),
]
WEAK = [
    ("user", r"""(?i)\b(?:user_?name|user|login|client_id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]+)""", "identifier"),
    ("blob", r"(?<![A-Za-z0-9+/])((?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40,})", "secret"),
    ("endpoint", r"""(\b(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D"'<>]+)""", "endpoint"),
]
KINDS = [*STRONG, *WEAK]
# Shortest value (first group of the pattern) that counts.
SHORTEST = {"assign": 8, "user": 3}


def _parts(kind: int) -> Column:
    """All matches of one kind in the text: kind, number, code points since the last match, length, whether it counts."""
    name, pattern, _ = KINDS[kind]
    text = F.coalesce("text", F.lit(""))
    between = F.split(text, pattern, -1)
    matches = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("v"), between.alias("b"))
    found = F.transform(matches, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.char_length(x["b"]).alias("gap"), F.char_length(x["m"]).alias("size"),
        (F.char_length(x["v"]) >= SHORTEST.get(name, 1)).alias("counts")))
    # The last piece follows the last match.
    return F.when(text.rlike(pattern), F.filter(found, lambda x: x["size"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind:int,i:int,gap:int,size:int,counts:boolean>>"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Spans of secrets in each document (doc_id, text): doc_id and `spans`, an array of (start, kind, end).

    Positions are code points, ends exclusive; kinds are numbers into KINDS; spans ascend by start and
    kind.  Weak identifiers and weak secrets count if the other lies within SCOPE, endpoints if both do.
    Null texts have no spans.  Rows that repeat a doc_id are scanned one by one.
    """
    rows = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat(*[_parts(k) for k in range(len(KINDS))]).alias("parts"))
            .select("doc_id", "row", F.explode_outer("parts").alias("p")).select("doc_id", "row", "p.*").repartition("row"))
    end = F.sum(F.col("gap") + F.col("size")).over(W.partitionBy("row", "kind").orderBy("i"))
    placed = (rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
              .select("doc_id", "row", "start", "end", F.when(F.col("counts"), F.col("kind")).alias("kind")))
    until = W.partitionBy("row").orderBy("start").rangeBetween(W.unboundedPreceding, W.currentRow)
    onwards = W.partitionBy("row").orderBy(F.desc("start")).rangeBetween(W.unboundedPreceding, W.currentRow)
    role = {r: F.col("kind").isin([k for k, x in enumerate(KINDS) if x[2] == r]) for r in ("identifier", "secret", "endpoint")}
    # Of the parts that start earlier the last end is nearest, of those that start later the first start.
    near = {r: F.coalesce(F.max(F.when(role[r], F.col("end"))).over(until) >= F.col("start") - SCOPE, F.lit(False))
            | F.coalesce(F.min(F.when(role[r], F.col("start"))).over(onwards) <= F.col("end") + SCOPE, F.lit(False)) for r in ("identifier", "secret")}
    linked = placed.withColumn("near_identifier", near["identifier"]).withColumn("near_secret", near["secret"])
    reported = ((F.col("kind") < len(STRONG)) | role["identifier"] & F.col("near_secret") | role["secret"] & F.col("near_identifier")
                | role["endpoint"] & F.col("near_identifier") & F.col("near_secret"))
    span = F.when(reported, F.struct("start", "kind", "end"))
    return linked.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("spans")).drop("row")


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the strong kinds, a digest of their spans, and all spans."""
    found = secret_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    strong = F.filter("spans", lambda s: s["kind"] < len(STRONG))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k][0]}") for k in range(len(STRONG))]
    return found.select("doc_id", *counts, F.sha2(_written(strong), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
