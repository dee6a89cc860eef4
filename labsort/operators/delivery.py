"""Stage 2 tables: what each customer order receives.

Manifest rows are grouped by customer order.  A row is deliverable when its
production code matched a sorted sample folder that did not fail (at least
one of its category folders has content).  Each order gets a report with one
line per manifest row and a ZIP bundle holding the category files of its
deliverable samples plus merged variant tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labsort.functions.ordering import number_within
from labsort.functions.text import bare_comma_cells_sql, extension_sql, quoted
from labsort.operators.manifest import (
    BUNDLE_NAME_INFIX,
    REPORT_NAME_SUFFIX,
    UNKNOWN_ORDER,
    stage1_batches,
)
from labsort.operators.routing import CATEGORY_FOLDERS
from labsort.session import reused
from labsort.sources.text import INVALID_UTF8, LINES_SQL, decoded

# Bundle member kinds in bundle order; Var files split into filtered and raw tables.
KIND_ORDER = ["bam", "qc", "sequence", "filtered", "raw"]
# Names of the merged variant tables per kind (the filtered rows go to the plain name).
MERGED_TABLE_NAMES = {"filtered": "merged_data.var.xls", "raw": "merged_data.filt.var.xls"}

_CATEGORIES = ", ".join(f"'{c}'" for c in CATEGORY_FOLDERS)


def sample_health(tree: DataFrame) -> DataFrame:
    """``failed`` when none of a sorted sample's category folders has any entry."""
    rows = tree.filter(F.expr(f"(depth = 2 AND is_dir) OR (depth = 4 AND get(parts, 2) IN ({_CATEGORIES}))"))
    per_sample = rows.selectExpr("batch", "get(parts, 1) AS sample", "depth").groupBy("batch", "sample").agg(
        F.expr("bool_or(depth = 2) AS __is_sample"), F.expr("bool_or(depth = 4) AS __content"))
    return (per_sample.filter("__is_sample").join(stage1_batches(tree), "batch", "left_semi")
            .selectExpr("batch", "sample", "NOT __content AS failed"))


def with_order_key(manifest: DataFrame) -> DataFrame:
    return manifest.withColumn("order_key", F.expr(f"coalesce(order_id, {quoted(UNKNOWN_ORDER)})"))


def deliverable_rows(manifest: DataFrame, matched: DataFrame, health: DataFrame) -> DataFrame:
    """Manifest rows with order key, matched sample and ``deliverable``."""
    rows = with_order_key(manifest).join(matched.select("batch", "row_no", "sample"), ["batch", "row_no"], "left")
    return (rows.join(health, ["batch", "sample"], "left")
            .withColumn("deliverable", F.expr("sample IS NOT NULL AND failed = false"))
            .drop("failed"))


def order_summary(rows: DataFrame) -> DataFrame:
    """One row per order: first-row customer, counts, all-failed flag, file names."""
    per_order = rows.groupBy("batch", "order_key").agg(
        F.expr("min(struct(row_no, customer_name)).customer_name AS customer_name"),
        F.expr("count(1) AS rows"), F.expr("count_if(deliverable) AS ok_rows"))
    who = "concat(coalesce(customer_name, 'null'), '-', order_key)"
    return per_order.selectExpr(
        "batch", "order_key", "customer_name", "rows", "ok_rows", "ok_rows = 0 AS all_failed",
        f"concat({who}, {quoted(REPORT_NAME_SUFFIX)}) AS report_name",
        f"concat({who}, {quoted(BUNDLE_NAME_INFIX)}, IF(ok_rows = 0, 'NO', ''), '.zip') AS bundle_name")


def delivered_texts(tree: DataFrame, contents: DataFrame, category: str, extension: str) -> tuple[DataFrame, DataFrame]:
    """``(texts, unreadable)`` of the files with an extension in one category folder of sorted batches.

    Texts have ``__text`` without its byte-order mark; unreadable files have a reason.
    """
    chosen = f"depth = 4 AND NOT is_dir AND get(parts, 2) = '{category}' AND {extension_sql('name')} = '{extension}'"
    files = (tree.filter(F.expr(chosen)).join(stage1_batches(tree), "batch", "left_semi")
             .selectExpr("batch", "get(parts, 1) AS sample", "name", "path"))
    read = files.join(decoded(contents.select("path", "content")).drop("content"), "path", "left")
    unreadable = read.filter("NOT coalesce(__valid, false)").selectExpr(
        "batch", "sample", "name", f"IF(__valid IS NULL, 'missing file', '{INVALID_UTF8}') AS reason")
    return read.filter("__valid").withColumn("__text", F.expr("regexp_replace(__text, '^\\uFEFF', '')")), unreadable


def fasta_lengths(tree: DataFrame, matched: DataFrame, contents: DataFrame) -> DataFrame:
    """Delivered length per matched sample from one FASTA in its Sequence folder.

    The pick is the smallest ``*.fasta`` name; its length counts ``A``-``Z``
    after the first line.  Only picked files' bytes are read.
    """
    samples = matched.filter("sample IS NOT NULL").select("batch", "sample").distinct()
    candidates = tree.filter(F.expr("depth = 4 AND get(parts, 2) = 'Sequence' AND endswith(lower(name), '.fasta')"))
    picks = (candidates.selectExpr("batch", "get(parts, 1) AS sample", "name", "is_dir", "path")
             .groupBy("batch", "sample").agg(F.expr("min(struct(name, is_dir, path)) AS p")))
    chosen = samples.join(picks, ["batch", "sample"], "left").selectExpr(
        "batch", "sample", "p.name AS fasta_name", "p.is_dir AS __is_dir", "p.path AS path")
    files = decoded(contents.select("path", "content").join(
        chosen.filter("path IS NOT NULL AND NOT __is_dir").select("path").distinct(), "path", "left_semi"))
    counted = files.selectExpr(
        "path", r"IF(__valid, regexp_count(regexp_replace(__text, r'^[^\r\n]*', ''), '[A-Z]'), 0) AS __len")
    return (chosen.join(counted, "path", "left")
            .selectExpr("batch", "sample", "fasta_name",
                        "CAST(IF(__is_dir, 0, coalesce(__len, 0)) AS BIGINT) AS length"))


def detail_report(rows: DataFrame, summary: DataFrame, lengths: DataFrame) -> DataFrame:
    """One report line per manifest row, numbered within its order by row number."""
    joined = (rows.join(summary.select("batch", "order_key", "report_name"), ["batch", "order_key"], "inner")
              .join(lengths.select("batch", "sample", "length"), ["batch", "sample"], "left")
              .withColumn("__blk", F.expr("floor(row_no / 4096)")))
    numbered = number_within(joined, ["batch", "order_key"], ["__blk"], ["row_no"], "line")
    return numbered.selectExpr(
        "batch", "order_key", "report_name", "line", "row_no", "production_code",
        "sample_code AS sample_name", "sample_type", "sequencing_project",
        "'' AS lab_status", "'' AS result_note", "'' AS risk_reason",
        "coalesce(estimated_fragment_size, '') AS estimated_fragment_size",
        "'' AS estimated_plasmid_length",
        "IF(sample IS NOT NULL AND coalesce(length, 0) > 0, CAST(length AS STRING), '') AS delivered_length")


def category_members(tree: DataFrame) -> DataFrame:
    """Files directly in a sorted sample's category folders, with their bundle kind."""
    files = tree.filter(F.expr(f"depth = 4 AND NOT is_dir AND get(parts, 2) IN ({_CATEGORIES})"))
    kind = """CASE get(parts, 2) WHEN 'Bam' THEN 'bam' WHEN 'QC' THEN 'qc' WHEN 'Sequence' THEN 'sequence'
              ELSE CASE WHEN instr(lower(name), '_filtered') > 0 THEN 'filtered'
                        WHEN instr(lower(name), '_raw') > 0 THEN 'raw' END END"""
    return files.selectExpr("batch", "get(parts, 1) AS sample", "get(parts, 2) AS category", "name",
                            "path", "size", "mtime", f"{kind} AS kind").filter("kind IS NOT NULL")


def bundle_entries(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Ordered members of each order's bundle, duplicate entry names flagged.

    Every deliverable row contributes its sample's members once, repeats
    included.  Order: kind, then contributing row, then name.
    """
    rank = "CASE kind " + " ".join(f"WHEN '{k}' THEN {i}" for i, k in enumerate(KIND_ORDER, 1)) + " END"
    contributing = rows.filter("deliverable").select("batch", "order_key", "row_no", "sample")
    joined = (contributing.join(members, ["batch", "sample"], "inner")
              .withColumn("entry_name", F.expr("concat(category, '/', name)"))
              .withColumn("__rank", F.expr(rank))
              .withColumn("__blk", F.expr("floor(row_no / 4096)")))
    numbered = reused(number_within(joined, ["batch", "order_key"], ["__rank", "__blk"],
                                    ["__rank", "row_no", "name"], "seq"))
    copies = (numbered.groupBy("batch", "order_key", "entry_name")
              .agg(F.expr("count(1) > 1 AS duplicate")))
    return (numbered.join(copies, ["batch", "order_key", "entry_name"], "inner")
            .select("batch", "order_key", "seq", "entry_name", "kind", "sample", "row_no", "path", "size", "mtime",
                    "duplicate"))


def bundle_name_conflicts(entries: DataFrame) -> DataFrame:
    """Entry names occurring more than once in an order's bundle."""
    return (entries.groupBy("batch", "order_key", "entry_name")
            .agg(F.expr("count(1) AS copies"), F.expr("sort_array(collect_set(sample)) AS samples"))
            .filter("copies > 1"))


def order_deliverables(summary: DataFrame, entries: DataFrame) -> DataFrame:
    """Members, bytes, samples and variant tables of each order's bundle."""
    per_order = entries.groupBy("batch", "order_key").agg(
        F.expr("count(1) AS members"), F.expr("sum(coalesce(size, 0)) AS bytes"),
        F.expr("count(DISTINCT sample) AS samples"),
        F.expr("count(DISTINCT IF(kind IN ('filtered', 'raw'), kind, NULL)) AS variant_tables"))
    return summary.select("batch", "order_key", "bundle_name").join(
        per_order, ["batch", "order_key"], "left").selectExpr(
        "batch", "order_key", "bundle_name",
        *[f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in ("members", "bytes", "samples", "variant_tables")])


def broken_variant_groups(entries: DataFrame, contents: DataFrame) -> DataFrame:
    """``(batch, order_key, kind)`` variant groups with a missing or undecodable file."""
    group = ["batch", "order_key", "kind"]
    files = entries.filter("kind IN ('filtered', 'raw')").select(*group, "path")
    texts = decoded(contents.select("path", "content").join(files.select("path").distinct(), "path", "left_semi"))
    return (files.join(texts.select("path", "__valid"), "path", "left")
            .groupBy(*group).agg(F.expr("bool_or(__valid IS NULL OR NOT __valid) AS __broken"))
            .filter("__broken").select(*group))


def variant_tables(entries: DataFrame, contents: DataFrame) -> DataFrame:
    """Every variant file that some order delivers, split into lines and cells once."""
    paths = entries.filter("kind IN ('filtered', 'raw')").select("path").distinct()
    texts = decoded(contents.select("path", "content").join(paths, "path", "left_semi"))
    return texts.selectExpr(
        "path", "__valid", f"IF(__valid, transform({LINES_SQL}, l -> {bare_comma_cells_sql('l')}), NULL) AS __lines")


def merge_variants(entries: DataFrame, contents: DataFrame) -> DataFrame:
    """Merged variant table rows per ``(batch, order_key, kind)``.

    The header is line 1 of the first file (by bundle order) with any line;
    every file then contributes its lines 2 and later, cells cut to the
    header's width.  A group with a missing or undecodable file gives no rows.

    Orders refer to the split files by path.  Rows are numbered by a running
    sum over the files of an order, so its lines are never sorted.
    """
    group = ["batch", "order_key", "kind"]
    split = reused(variant_tables(entries, contents))
    files = (entries.filter("kind IN ('filtered', 'raw')").select(*group, "seq", "path")
             .join(split.selectExpr("path", "__valid", "size(__lines) AS __n"), "path", "left"))
    whole = files.groupBy(*group).agg(
        F.expr("bool_and(coalesce(__valid, false)) AS __whole"),
        F.expr("min(IF(__n > 0, struct(seq, path), NULL)).path AS path")).filter("__whole AND path IS NOT NULL")
    header = whole.join(split, "path").selectExpr(*group, "__lines[0] AS __header")
    earlier = Window.partitionBy(*group).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("__before", F.coalesce(F.sum(F.expr("greatest(__n - 1, 0)")).over(earlier), F.lit(0)))
    body = (placed.join(header, group).join(split.select("path", "__lines"), "path")
            .select(*group, "__before", "__header", F.expr("posexplode(slice(__lines, 2, greatest(__n - 1, 0))) AS (__pos, __cells)"))
            .selectExpr(*group, "CAST(__before + __pos + 1 AS BIGINT) AS row_no",
                        "slice(__cells, 1, size(__header)) AS cells"))
    head = header.selectExpr(*group, "CAST(0 AS BIGINT) AS row_no", "__header AS cells")
    name = "CASE kind " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in MERGED_TABLE_NAMES.items()) + " END"
    return (body.unionByName(head)
            .selectExpr("batch", "order_key", "kind", f"{name} AS entry_name", "row_no", "cells"))
