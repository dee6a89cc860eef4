"""Stage 2 inputs: the sorted result tree and the manifest workbooks.

The result root holds one folder per sorted batch (stage 1 output), the
batch's manifest workbook ``<batch>.xlsx`` or ``<batch>.xls`` beside it, and a
``<batch>-result`` marker once the batch was delivered.  Manifest cells are
read by position: column 0 is the production code, which is a prefix of the
sample folder name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsort.functions.ordering import number_within
from labsort.functions.text import date_text_sql, is_blank_sql, java_trim_sql, number_text_sql, quoted
from labsort.operators.routing import distinct_entries
from labsort.session import shared
from labsort.sources.tables import DEFAULT_LAYOUT, Layout, one_copy

RESULT_MARKER_SUFFIX = "-result"

# Manifest fields by 0-based column position; other columns are ignored.
MANIFEST_FIELDS = [
    (0, "production_code"), (2, "order_id"), (4, "customer_name"), (5, "sample_code"),
    (6, "sequence"), (7, "sample_type"), (8, "sequencing_project"),
    (10, "estimated_fragment_size"), (13, "plate_no"), (14, "well_no"), (15, "barcode"),
    (16, "concentration"), (17, "remark"),
]
MANIFEST_COLUMNS = ["batch", "row_no"] + [name for _, name in MANIFEST_FIELDS]
PLATE_SHEET_WIDTH = 18

# Group names used when a plate or order is missing (Chinese: "unknown plate", "unknown order").
UNKNOWN_PLATE = "未知板号"
UNKNOWN_ORDER = "未知订单"
# Output folder and file name parts (Chinese: "split by plate", "sequencing results",
# "sequencing details").
PLATES_FOLDER_SUFFIX = "-分板"
RESULTS_FOLDER_SUFFIX = "-测序结果"
REPORT_NAME_SUFFIX = "-测序明细.xlsx"
BUNDLE_NAME_INFIX = "-测序结果"
REPORT_SHEET = "测序明细"
PLATE_SHEET = "Sheet1"


# ---- result tree --------------------------------------------------------------

def result_tree(inventory: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct result-root rows with ``batch`` (first segment), ``parts`` and ``depth``."""
    rows = distinct_entries(inventory.filter(F.col("root") == layout.result))
    return shared(rows.selectExpr(
        "path", "name", "is_dir", "size", "mtime", "substring_index(path, '/', 1) AS batch",
        "split(path, '/') AS parts", "size(split(path, '/')) AS depth"))


def stage1_batches(tree: DataFrame) -> DataFrame:
    """Top-level folders that are not delivery markers."""
    return (tree.filter(F.expr(f"depth = 1 AND is_dir AND NOT endswith(name, '{RESULT_MARKER_SUFFIX}')"))
            .select("batch"))


def result_samples(tree: DataFrame) -> DataFrame:
    """Direct subfolders of stage 1 batches: ``(batch, sample)``."""
    samples = tree.filter(F.expr("depth = 2 AND is_dir")).selectExpr("batch", "name AS sample")
    return samples.join(stage1_batches(tree), "batch", "left_semi")


def manifest_files(tree: DataFrame) -> DataFrame:
    """Top-level workbook files ``<batch>.xlsx`` / ``<batch>.xls``; ``.xlsx`` wins."""
    files = tree.filter(F.expr("depth = 1 AND NOT is_dir AND (endswith(name, '.xlsx') OR endswith(name, '.xls'))"))
    files = files.selectExpr(
        "name AS workbook",
        "IF(endswith(name, '.xlsx'), substring(name, 1, char_length(name) - 5), "
        "substring(name, 1, char_length(name) - 4)) AS batch",
        "IF(endswith(name, '.xlsx'), 0, 1) AS preference")
    return (files.groupBy("batch").agg(F.expr("min(struct(preference, workbook)) AS w"))
            .selectExpr("batch", "w.workbook AS workbook"))


def pair_manifests(tree: DataFrame) -> DataFrame:
    """Each stage 1 batch with its manifest workbook."""
    return manifest_files(tree).join(stage1_batches(tree), "batch", "left_semi").select("batch", "workbook")


def delivery_markers(tree: DataFrame) -> DataFrame:
    """Batches whose ``<batch>-result`` entry (file or folder) exists at top level."""
    n = len(RESULT_MARKER_SUFFIX)
    return (tree.filter(F.expr(f"depth = 1 AND endswith(name, '{RESULT_MARKER_SUFFIX}')"))
            .selectExpr(f"substring(name, 1, char_length(name) - {n}) AS batch").distinct())


def pending_batches(tree: DataFrame) -> DataFrame:
    """Paired batches without a delivery marker."""
    return pair_manifests(tree).join(delivery_markers(tree), "batch", "left_anti")


def delivery_status(tree: DataFrame) -> DataFrame:
    """delivered / pending / no_manifest for every stage 1 batch, with its sample count."""
    counts = result_samples(tree).groupBy("batch").agg(F.count(F.lit(1)).alias("samples"))
    marked = delivery_markers(tree).withColumn("__marked", F.lit(True))
    paired = pair_manifests(tree).select("batch").withColumn("__paired", F.lit(True))
    return (stage1_batches(tree).join(marked, "batch", "left").join(paired, "batch", "left")
            .join(counts, "batch", "left")
            .selectExpr("batch", """CASE WHEN __marked THEN 'delivered' WHEN __paired THEN 'pending'
                                         ELSE 'no_manifest' END AS status""",
                        "CAST(coalesce(samples, 0) AS BIGINT) AS samples"))


def orphan_manifests(tree: DataFrame) -> DataFrame:
    """Top-level workbook files whose batch has no stage 1 folder (yet)."""
    files = tree.filter(F.expr("depth = 1 AND NOT is_dir AND (endswith(name, '.xlsx') OR endswith(name, '.xls'))"))
    files = files.selectExpr(
        "name AS workbook",
        "IF(endswith(name, '.xlsx'), substring(name, 1, char_length(name) - 5), "
        "substring(name, 1, char_length(name) - 4)) AS batch")
    return files.join(stage1_batches(tree), "batch", "left_anti").select("workbook", "batch")


# ---- cells ------------------------------------------------------------------

def normalize_cells(cells: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Text value of every cell as the manifest uses it (repeated cells once)."""
    value = (f"CASE cell_type WHEN 'STRING' THEN {java_trim_sql('text')} "
             f"WHEN 'NUMERIC' THEN {number_text_sql('number')} "
             f"WHEN 'DATE' THEN {date_text_sql('ts', session_time_zone)} "
             f"WHEN 'BOOLEAN' THEN CAST(flag AS STRING) "
             f"WHEN 'FORMULA' THEN text END")
    return (one_copy(cells)
            .selectExpr("workbook", "sheet_no", "row_no", "col_no", "cell_type", f"{value} AS value"))


def workbook_rows(values: DataFrame, workbooks: DataFrame) -> DataFrame:
    """First-sheet rows of the given workbooks, fields pivoted by position.

    Adds ``is_first`` (the first row present of its workbook) and
    ``code_blank``.  The first row is found by a per-workbook aggregate, so a
    workbook with a million rows is not sorted in one task.
    """
    first_sheet = values.filter("sheet_no = 0").join(workbooks, "workbook", "inner")
    pivot = [F.expr(f"max(IF(col_no = {pos}, value, NULL)) AS {name}") for pos, name in MANIFEST_FIELDS]
    rows = first_sheet.groupBy("batch", "workbook", "row_no").agg(*pivot)
    firsts = rows.groupBy("workbook").agg(F.min("row_no").alias("__first"))
    return (rows.join(firsts, "workbook", "inner")
            .withColumn("is_first", F.expr("row_no = __first"))
            .withColumn("code_blank", F.expr(is_blank_sql("production_code")))
            .drop("__first"))


def parse_rows(rows: DataFrame) -> DataFrame:
    """Manifest rows: not the first row present, and a non-blank production code."""
    return rows.filter("NOT is_first AND NOT code_blank").select(*MANIFEST_COLUMNS)


def reject_rows(rows: DataFrame) -> DataFrame:
    """Rows loading drops, with the reason and the code as read."""
    return (rows.filter("is_first OR code_blank")
            .selectExpr("batch", "row_no", "IF(is_first, 'first_row', 'blank_code') AS reason",
                        "production_code AS code"))


def manifest_headers(values: DataFrame, pairs: DataFrame) -> DataFrame:
    """Row 0 of each paired manifest's first sheet as a dense list.

    Positions without a cell hold ``''``; a present cell with no value stays
    null; no row 0 gives an empty list.
    """
    row0 = values.filter("sheet_no = 0 AND row_no = 0")
    per_book = row0.groupBy("workbook").agg(
        F.expr("max(col_no) AS __max"),
        F.expr("map_from_entries(collect_list(struct(col_no, value))) AS __cells"))
    dense = "transform(sequence(0, __max), i -> IF(map_contains_key(__cells, i), __cells[i], ''))"
    return (pairs.join(per_book, "workbook", "left")
            .selectExpr("batch", f"IF(__max IS NULL, CAST(array() AS ARRAY<STRING>), {dense}) AS headers"))


# ---- matching -----------------------------------------------------------------

def match_samples(manifest: DataFrame, samples: DataFrame) -> DataFrame:
    """Sample folder of each manifest row: the smallest folder name starting with the code.

    A prefix join without a nested loop: each folder is cut to every code
    length that occurs in its batch, the smallest folder per
    ``(batch, prefix)`` is kept, and manifest rows equi-join on
    ``(batch, production_code)``.
    """
    lengths = manifest.selectExpr("batch", "char_length(production_code) AS __len").distinct()
    prefixes = (samples.join(lengths, "batch", "inner")
                .filter(F.expr("char_length(sample) >= __len"))
                .selectExpr("batch", "substring(sample, 1, __len) AS production_code", "sample")
                .groupBy("batch", "production_code").agg(F.min("sample").alias("sample")))
    return (manifest.select("batch", "row_no", "production_code")
            .join(prefixes, ["batch", "production_code"], "left")
            .select("batch", "row_no", "production_code", "sample"))


def duplicate_codes(manifest: DataFrame) -> DataFrame:
    """Codes listed on more than one row of a batch's manifest."""
    return (manifest.groupBy("batch", "production_code")
            .agg(F.expr("count(1) AS rows"), F.expr("sort_array(collect_list(row_no)) AS row_nos"),
                 F.expr("sort_array(collect_set(order_id)) AS orders"))
            .filter("rows > 1"))


# ---- plates -------------------------------------------------------------------

def with_plate_key(manifest: DataFrame) -> DataFrame:
    return manifest.withColumn("plate_key", F.expr(f"coalesce(plate_no, {quoted(UNKNOWN_PLATE)})"))


def plate_layout(manifest: DataFrame, matched: DataFrame) -> DataFrame:
    """Samples under each plate, plus a null-sample row for plates with no match."""
    rows = with_plate_key(manifest).select("batch", "row_no", "plate_key").join(
        matched.select("batch", "row_no", "sample"), ["batch", "row_no"], "inner")
    per_plate = rows.groupBy("batch", "plate_key", "sample").agg(F.lit(1).alias("__one"))
    any_match = per_plate.groupBy("batch", "plate_key").agg(F.expr("count(sample) AS __matched"))
    empty = any_match.filter("__matched = 0").selectExpr("batch", "plate_key", "CAST(NULL AS STRING) AS sample")
    return per_plate.filter("sample IS NOT NULL").select("batch", "plate_key", "sample").unionByName(empty)


def plate_counts(manifest: DataFrame, matched: DataFrame) -> DataFrame:
    rows = with_plate_key(manifest).select("batch", "row_no", "plate_key").join(
        matched.select("batch", "row_no", "sample"), ["batch", "row_no"], "inner")
    return rows.groupBy("batch", "plate_key").agg(
        F.expr("count(1) AS manifest_rows"), F.expr("count(sample) AS matched_rows"),
        F.expr("count(DISTINCT sample) AS samples"))


def plate_target(batch: str = "batch", plate_key: str = "plate_key") -> str:
    return (f"concat({batch}, '{RESULT_MARKER_SUFFIX}/', {batch}, {quoted(PLATES_FOLDER_SUFFIX)}, '/', "
            f"{plate_key}, '.xlsx')")


def plate_sheets(manifest: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows of each plate's sheet: the original header, then its manifest rows in order."""
    keyed = with_plate_key(manifest)
    by_pos = {pos: name for pos, name in MANIFEST_FIELDS}
    cells = ", ".join(by_pos.get(i, "CAST(NULL AS STRING)") for i in range(PLATE_SHEET_WIDTH))
    body = keyed.selectExpr("batch", "plate_key", "row_no AS __row", "floor(row_no / 4096) AS __blk",
                            f"array({cells}) AS cells")
    body = number_within(body, ["batch", "plate_key"], ["__blk"], ["__row"], "row_no")
    plates = keyed.select("batch", "plate_key").distinct()
    head = plates.join(headers, "batch", "inner").selectExpr(
        "batch", "plate_key", "CAST(0 AS BIGINT) AS row_no", "headers AS cells")
    rows = body.select("batch", "plate_key", "row_no", "cells").unionByName(head)
    return rows.selectExpr("batch", "plate_key", f"{plate_target()} AS target_path", "row_no", "cells")
