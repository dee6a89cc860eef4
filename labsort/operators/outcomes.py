"""Stage 1 results per sample and per batch.

A sample is NORMAL when it routed at least one file and its copy raised no
error, otherwise EMPTY.  A batch outcome ties the sample counts to the
batch's latest split attempt: FAILED when the whole attempt failed,
PARTIAL_SUCCESS when some sample failed to copy, else SUCCESS (even when
every sample is EMPTY).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsort.functions.text import quoted
from labsort.operators.routing import results_roots, sample_folders
from labsort.sources.tables import DEFAULT_LAYOUT, Layout, one_copy

ERROR_TEXT_LIMIT = 2000

OUTCOME_COLUMNS = [
    "task_id", "batch", "size_bytes", "start_time", "end_time", "duration_ms", "status",
    "order_count", "sample_total", "sample_normal", "sample_empty", "sample_failed",
    "output_path", "error_message", "sample_errors",
]


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Each batch's split attempt with the greatest start, ties by greatest task id."""
    return (attempts.groupBy("batch")
            .agg(F.expr("max(struct(started_at, task_id, ended_at, error_message)) AS a"))
            .selectExpr("batch", "a.task_id AS task_id", "a.started_at AS started_at",
                        "a.ended_at AS ended_at", "a.error_message AS error_message"))


def sample_errors(attempts: DataFrame, copy_errors: DataFrame) -> DataFrame:
    """Copy error of each sample in its batch's latest attempt (smallest text if several)."""
    latest = latest_attempts(attempts).select("batch", "task_id")
    return (copy_errors.join(latest, ["batch", "task_id"], "inner")
            .groupBy("batch", "sample").agg(F.min("error").alias("error")))


def classify_samples(entries: DataFrame, routed: DataFrame, errors: DataFrame) -> DataFrame:
    """NORMAL or EMPTY for every sample, gated and empty ones included."""
    counts = routed.groupBy("batch", "sample").agg(F.count(F.lit(1)).alias("routed"))
    joined = (sample_folders(entries).join(counts, ["batch", "sample"], "left")
              .join(errors, ["batch", "sample"], "left"))
    return joined.selectExpr(
        "batch", "results_root", "sample", "CAST(coalesce(routed, 0) AS BIGINT) AS routed", "error",
        "IF(coalesce(routed, 0) > 0 AND error IS NULL, 'NORMAL', 'EMPTY') AS classification")


def sample_category_counts(classified: DataFrame, routed: DataFrame) -> DataFrame:
    """Per sample: deliverable, and routed file counts per category."""
    per_cat = routed.groupBy("batch", "sample").agg(
        *[F.expr(f"count_if(category = '{c}') AS {c.lower()}") for c in ("Bam", "Var", "Sequence", "QC")])
    return classified.join(per_cat, ["batch", "sample"], "left").selectExpr(
        "batch", "sample", "classification = 'NORMAL' AS deliverable",
        *[f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in ("bam", "var", "sequence", "qc")])


def skipped_batches(trees: DataFrame, entries: DataFrame) -> DataFrame:
    """Upload batches a split skips: no results folder, or no sample folder in it."""
    batches = trees.filter(F.expr("is_dir AND instr(path, '/') = 0")).select("batch").distinct()
    with_samples = sample_folders(entries).select("batch").distinct().withColumn("__has", F.lit(True))
    joined = batches.join(results_roots(trees), "batch", "left").join(with_samples, "batch", "left")
    return joined.selectExpr(
        "batch", """CASE WHEN results_root IS NULL THEN 'no_results_root'
                         WHEN __has IS NULL THEN 'no_samples' END AS reason""").filter("reason IS NOT NULL")


def batch_outcomes(classified: DataFrame, attempts: DataFrame,
                   layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One outcome per batch that has samples and a split attempt."""
    per_batch = classified.groupBy("batch").agg(
        F.expr("count(1) AS total"),
        F.expr("count_if(classification = 'NORMAL') AS normal"),
        F.expr("count_if(classification = 'EMPTY') AS empty"),
        F.expr("count_if(error IS NOT NULL) AS failed"),
        # Only failed samples are collected, sorted by sample name.
        F.expr("sort_array(collect_list(IF(error IS NOT NULL, struct(sample, "
               "concat(results_root, '/', sample, ': ', error) AS m), NULL))) AS errs"))
    joined = per_batch.join(latest_attempts(attempts), "batch", "inner")
    failed = "error_message IS NOT NULL"
    return joined.selectExpr(
        "task_id", "batch", "CAST(0 AS BIGINT) AS size_bytes",
        "started_at AS start_time", "ended_at AS end_time",
        "CAST(coalesce(timestampdiff(MILLISECOND, started_at, ended_at), 0) AS BIGINT) AS duration_ms",
        f"CASE WHEN {failed} THEN 'FAILED' WHEN failed > 0 THEN 'PARTIAL_SUCCESS' ELSE 'SUCCESS' END AS status",
        "CAST(1 AS BIGINT) AS order_count",
        *[f"CAST(IF({failed}, 0, {src}) AS BIGINT) AS {dst}"
          for src, dst in (("total", "sample_total"), ("normal", "sample_normal"),
                           ("empty", "sample_empty"), ("failed", "sample_failed"))],
        f"IF({failed}, CAST(NULL AS STRING), concat({quoted(layout.result + '/')}, batch)) AS output_path",
        f"substring(error_message, 1, {ERROR_TEXT_LIMIT}) AS error_message",
        f"IF({failed}, CAST(array() AS ARRAY<STRING>), transform(errs, e -> e.m)) AS sample_errors")


def category_volume(routed: DataFrame) -> DataFrame:
    """Files, bytes and samples each batch routes per category, for sizing stage 1 copies."""
    return routed.groupBy("batch", "category").agg(
        F.expr("count(1) AS files"), F.expr("CAST(sum(coalesce(size, 0)) AS BIGINT) AS bytes"),
        F.expr("count(DISTINCT sample) AS samples"))


# Kind of a copy error: the text before its first ": " (the exception class), or the whole text.
ERROR_KIND_SQL = "IF(instr(error, ': ') > 0, substring_index(error, ': ', 1), error)"


def copy_error_kinds(attempts: DataFrame, copy_errors: DataFrame) -> DataFrame:
    """Copy errors per kind over all attempts, and how many hit batches' latest attempts."""
    latest = latest_attempts(attempts).selectExpr("batch", "task_id", "true AS __latest")
    errors = (one_copy(copy_errors)
              .join(latest, ["batch", "task_id"], "left")
              .withColumn("kind", F.expr(ERROR_KIND_SQL)))
    return errors.groupBy("kind").agg(
        F.expr("count(1) AS errors"), F.expr("count(DISTINCT batch) AS batches"),
        F.expr("count(DISTINCT batch, sample) AS samples"),
        F.expr("count_if(__latest IS NOT NULL) AS in_latest_attempts"))
