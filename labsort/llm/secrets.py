"""Secrets in texts, scanned once per distinct text and rule version.

Every text is addressed by the SHA-256 of its content.  The ledger has one row
per scan of such a blob: the rule versions that ran and the spans they found.
A run scans only blobs with rule versions that the ledger lacks, adds those
rows, and joins all findings back to every document that holds the blob.
Changing a rule means raising its version: old texts are then scanned again for
that rule only.

Spans count code points, end exclusive.  A null text counts as empty; rows that
repeat an id each get a result.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labsort.llm.storage import SMALL, new_path, stored


class Rule(NamedTuple):
    """A kind of secret; with a group, that part must have ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0


#: A key up to its END line; without one, up to the last line that can belong to it.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-[^-]++){0,20}-----END [A-Z ]*PRIVATE KEY-----"
               r"|(?:\s++(?:Proc-Type|DEK-Info):[^\r\n]*+)*+(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{16,}+)*+"
               r"(?:(?:\s|\\[nr])++[A-Za-z0-9+/]++={1,2})?+)")

RULES = [
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule("private_key", 2, PRIVATE_KEY),
    Rule("github", 1, r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", 1, r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("cloud_key", 1, r"""(?i)secret_?(?:access_?)?key["']?\x20*[:=]\x20*["']?[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+])"""),
]
BASE_KINDS = ["assign", "access", "hex"]
SPANS = "array<struct<start:int,place:int,end:int,kind:string>>"


def _found(text: Column, rule: Rule, place: int) -> Column:
    """Spans of a rule's matches: what stands between them tells where they begin."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, rule.pattern, -1)
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    steps = F.zip_with(F.arrays_zip(matches.alias("m"), values.alias("v")), F.slice(between, 1, F.size(matches)),
                       lambda x, gap: F.struct(F.length(gap).alias("gap"), F.length(x["m"]).alias("size"),
                                               (F.length(x["v"]) >= rule.least).alias("fits")))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), (start + x["size"]).alias("end"),
                        F.lit(rule.kind).alias("kind"))
        spans = F.when(x["fits"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((start + x["size"]).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, step)["spans"]).otherwise(F.array().cast(SPANS))


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def scan(docs: DataFrame, ledger: str, rules: list[Rule] = RULES) -> DataFrame:
    """doc_id, blob and spans of every document, sorted by start and then by rule.

    ``ledger`` is a folder on shared storage; it is created by the first run.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    current = F.array(*[F.lit(f"{r.kind}@{r.version}") for r in rules])
    blobs = texts.groupBy("blob").agg(F.first("text").alias("text"))
    if _exists(spark, ledger):
        known = spark.read.parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("known"))
        blobs = blobs.join(known, "blob", "left").withColumn(
            "scanned", F.array_except(current, F.coalesce("known", F.array().cast("array<string>"))))
    else:
        blobs = blobs.withColumn("scanned", current)
    found = [F.when(F.array_contains("scanned", f"{r.kind}@{r.version}"), _found(F.col("text"), r, place))
             .otherwise(F.array().cast(SPANS)) for place, r in enumerate(rules)]
    (blobs.where(F.size("scanned") > 0).select("blob", "scanned", F.concat(*found).alias("spans"))
     .withColumn("spans", F.transform("spans", lambda s: s.withField("version", _version(s["kind"], rules))))
     .write.mode("append").parquet(ledger))

    live = F.filter("spans", lambda s: F.array_contains(current, F.concat_ws("@", s["kind"], s["version"])))
    findings = (spark.read.parquet(ledger).where(F.size("spans") > 0).withColumn("spans", live)
                .groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans")))
    return (texts.drop("text").join(findings, "blob", "left")
            .select("doc_id", "blob", F.coalesce("spans", F.array().cast(findings.schema["spans"].dataType)).alias("spans")))


def _version(kind: Column, rules: list[Rule]) -> Column:
    out = F.lit(None).cast("int")
    for rule in rules:
        out = F.when(kind == rule.kind, F.lit(rule.version)).otherwise(out)
    return out


def redacted(docs: DataFrame, ledger: str) -> DataFrame:
    """The documents with each secret replaced by ``[secret]``; other columns stay, n_chars follows.

    Findings reach a document through its text, so versions that share an id keep their own.
    """
    found = stored(scan(docs, ledger).where(F.size("spans") > 0).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
                   .dropDuplicates(["_blob"]), "secret-spans")
    if (found.agg(F.sum(F.size("_spans"))).first()[0] or 0) <= SMALL:
        found = F.broadcast(found)
    rows = docs.join(found, F.sha2(docs["text"], 256) == F.col("_blob"), "left")

    def hide(done: Column, span: Column) -> Column:
        kept = F.substring(docs["text"], done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], kept, F.lit("[secret]"))).alias("out"))

    whole = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), hide,
                        lambda done: F.concat(done["out"], F.substring(docs["text"], done["at"] + 1, F.length(docs["text"]))))
    rows = rows.withColumn("text", F.when(F.col("_blob").isNotNull(), whole).otherwise(docs["text"]))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("_blob").isNotNull(), F.length("text")).otherwise(F.col("n_chars")))
    return rows.select(*docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document; without a ledger folder, the run starts a new one."""
    found = scan(spark.read.parquet(f"{tables_dir}/documents.parquet"), ledger or new_path(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
