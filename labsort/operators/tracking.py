"""Where ordered samples and delivered batches stand, for staff who answer customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsort.operators import manifest as m


def trace_samples(manifest: DataFrame, entries: DataFrame, tree: DataFrame, health: DataFrame,
                  copy_errors: DataFrame) -> DataFrame:
    """Stage of every manifest row: missing, uploaded, sorted, failed or delivered.

    A row's sample is looked up among the sorted folders first, then among the
    uploads of its batch.
    """
    row = ["batch", "row_no"]
    placed = m.match_samples(manifest, m.result_samples(tree)).select(*row, F.col("sample").alias("sorted_sample"))
    uploads = entries.filter("sample IS NOT NULL").select("batch", "sample").distinct()
    sent = m.match_samples(manifest, uploads).select(*row, F.col("sample").alias("sent_sample"))
    status = m.delivery_status(tree).select("batch", "status")
    return (manifest.select(*row, "production_code", "order_id").join(placed, row).join(sent, row)
            .withColumn("sample", F.coalesce("sorted_sample", "sent_sample"))
            .join(health, ["batch", "sample"], "left").join(status, "batch", "left")
            .join(copy_errors, ["batch", "sample"], "left")
            .selectExpr(*row, "production_code", "order_id", "sample",
                        """CASE WHEN sample IS NULL THEN 'missing' WHEN sorted_sample IS NULL THEN 'uploaded'
                                WHEN failed THEN 'failed' WHEN status = 'delivered' THEN 'delivered'
                                ELSE 'sorted' END AS stage""", "error"))


def stale_deliveries(tree: DataFrame) -> DataFrame:
    """Delivered batches with the files and manifest that changed after their delivery.

    Unknown times never count as a change, and neither do those of folders.
    """
    top = tree.filter("depth = 1").select("name", "mtime")
    marker = F.concat("batch", F.lit(m.RESULT_MARKER_SUFFIX))
    delivered = (m.delivery_status(tree).filter("status = 'delivered'").select("batch", marker.alias("name"))
                 .join(top, "name").select("batch", F.col("mtime").alias("delivered_at")))
    books = m.pair_manifests(tree).withColumnRenamed("workbook", "name").join(top, "name")
    files = tree.filter("depth > 1 AND NOT is_dir").select("batch", "mtime", F.lit(False).alias("is_manifest"))
    changes = (files.unionByName(books.select("batch", "mtime", F.lit(True).alias("is_manifest")))
               .join(delivered, "batch").filter("mtime > delivered_at").groupBy("batch")
               .agg(F.bool_or("is_manifest").alias("manifest_changed"),
                    F.count_if(~F.col("is_manifest")).alias("changed_files"), F.max("mtime").alias("last_change")))
    return delivered.join(changes, "batch", "left").selectExpr(
        "batch", "delivered_at", "coalesce(manifest_changed, false) AS manifest_changed",
        "coalesce(changed_files, 0) AS changed_files", "last_change", "last_change IS NOT NULL AS stale")
