"""Stage 1: find each upload's samples and route their files by category.

An upload batch is a top-level folder of the inbox (or of the archive, for
batches that were already consumed).  Its samples are the folders directly in
its ``results`` folder, or ``07_results`` when there is no ``results``.  Each
sample's files are routed by name into four categories:

* ``Bam``      -- alignments: extension ``bam`` or ``bai``
* ``Var``      -- variant tables: ``csv``/``xls``/``xlsx`` named ``_filtered`` or ``_raw``
* ``Sequence`` -- every ``ab1`` trace plus the preferred ``fasta`` files
* ``QC``       -- ``png`` coverage plots and ``html``/``htm`` frequency-wave or annotation pages

All operators key on ``(batch, sample)``.  Per-sample facts are computed with
partial aggregation and joined back, so a pooled batch with many samples
spreads over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsort.functions.text import extension_sql, quoted
from labsort.session import bucketed
from labsort.sources.tables import DEFAULT_LAYOUT, Layout, one_copy

RESULTS = "results"
RESULTS_ALT = "07_results"
REFERENCE_ANALYSIS = "reference_analysis"
# Folder names of the sorted output; subtrees with these names are never re-routed.
CATEGORY_FOLDERS = ["Bam", "Var", "Sequence", "QC"]

_EXT = extension_sql("name")
_LNAME = "lower(name)"
IS_ALIGNMENT = f"{_EXT} IN ('bam', 'bai')"
IS_VARIANT_TABLE = (f"({_EXT} IN ('csv', 'xls', 'xlsx') AND "
                    f"(instr({_LNAME}, '_filtered') > 0 OR instr({_LNAME}, '_raw') > 0))")
IS_TRACE = f"{_EXT} = 'ab1'"
IS_QC = (f"(({_EXT} = 'png' AND instr({_LNAME}, 'coverage') > 0) OR "
         f"({_EXT} IN ('html', 'htm') AND "
         f"(instr({_LNAME}, 'frequency_wave') > 0 OR instr({_LNAME}, 'plann') > 0)))")
# FASTA names that survive the first cut: no consensus aggregates ("all", "best").
FASTA_SURVIVES = (f"({_EXT} = 'fasta' AND instr({_LNAME}, 'all') = 0 "
                  f"AND instr({_LNAME}, 'best') = 0)")


def distinct_entries(inventory: DataFrame) -> DataFrame:
    """Inventory rows listed twice count once (copies share root and path)."""
    return one_copy(inventory)


def upload_trees(inventory: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                 include_archive: bool = True) -> DataFrame:
    """Inbox rows, plus archive rows of batches that have no inbox rows.

    Adds ``batch`` (first path segment).  Whether a batch has inbox rows is
    a per-batch fact computed by one partial aggregate.
    """
    roots = [layout.inbox, layout.archive] if include_archive else [layout.inbox]
    inv = distinct_entries(inventory.filter(F.col("root").isin(*roots)))
    inv = inv.withColumn("batch", F.expr("substring_index(path, '/', 1)"))
    if not include_archive:
        return inv
    in_inbox = inv.groupBy("batch").agg(F.expr(f"bool_or(root = {quoted(layout.inbox)}) AS __in_inbox"))
    return (inv.join(in_inbox, "batch", "inner")
            .filter(F.expr(f"root = {quoted(layout.inbox)} OR NOT __in_inbox"))
            .drop("__in_inbox"))


def results_roots(trees: DataFrame) -> DataFrame:
    """Per batch, ``results`` if that folder exists (even empty), else ``07_results``."""
    candidates = trees.filter(F.expr(
        f"is_dir AND size(split(path, '/')) = 2 AND name IN ('{RESULTS}', '{RESULTS_ALT}')"))
    return (candidates.groupBy("batch")
            .agg(F.expr(f"bool_or(name = '{RESULTS}') AS has_results"))
            .selectExpr("batch", f"IF(has_results, '{RESULTS}', '{RESULTS_ALT}') AS results_root"))


def locate_samples(inventory: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                   include_archive: bool = True) -> DataFrame:
    """Tag every entry at or below a batch's results root.

    ``sample`` is the first segment below the results root (null for the
    root itself and for loose files in it); ``rel_path`` is the path below
    the sample folder (``''`` for the folder itself).  The results-root
    branch reads only folder rows two levels deep (its filter reaches the
    scan).  A job that runs several operators on the result stores it first,
    see ``by_sample``.
    """
    trees = upload_trees(inventory, layout, include_archive)
    located = (trees.join(results_roots(trees), "batch", "inner")
               .withColumn("__p", F.expr("split(path, '/')"))
               .filter(F.expr("get(__p, 1) = results_root")))
    in_sample = "(size(__p) >= 4 OR (size(__p) = 3 AND is_dir))"
    return located.selectExpr(
        "batch", "results_root",
        f"IF({in_sample}, get(__p, 2), NULL) AS sample",
        f"""CASE WHEN size(__p) <= 2 THEN ''
                 WHEN {in_sample} THEN array_join(slice(__p, 4, greatest(size(__p) - 3, 0)), '/')
                 ELSE get(__p, 2) END AS rel_path""",
        "path", "name", "is_dir", "size", "mtime")


def by_sample(entries: DataFrame) -> DataFrame:
    """Store located entries dealt out by batch and sample.

    Everything stage 1 decides is per sample, so its aggregates and joins then
    find their rows in place and shuffle nothing more.  A batch of any size is
    spread over all partitions.
    """
    return bucketed(entries, "batch", "sample")


def locate_flat_samples(trees: DataFrame) -> DataFrame:
    """Entries of trees in the flat layout ``<batch>/<sample>/...``.

    The batch folder itself is the results root (``results_root`` is ``''``);
    its direct subfolders are the samples.  ``trees`` needs ``batch``.
    """
    rows = trees.withColumn("__p", F.expr("split(path, '/')"))
    in_sample = "(size(__p) >= 3 OR (size(__p) = 2 AND is_dir))"
    return rows.selectExpr(
        "batch", "'' AS results_root",
        f"IF({in_sample}, get(__p, 1), NULL) AS sample",
        f"""CASE WHEN size(__p) <= 1 THEN ''
                 WHEN {in_sample} THEN array_join(slice(__p, 3, greatest(size(__p) - 2, 0)), '/')
                 ELSE get(__p, 1) END AS rel_path""",
        "path", "name", "is_dir", "size", "mtime")


def sample_folders(entries: DataFrame) -> DataFrame:
    """Samples are exactly the folders directly in the results root."""
    return (entries.filter(F.expr("sample IS NOT NULL AND rel_path = '' AND is_dir"))
            .select("batch", "results_root", "sample"))


def profile_samples(entries: DataFrame) -> DataFrame:
    """Gate and type of each sample, from its direct children only.

    ``gated``: a ``reference_analysis`` folder (any case) and no ``.ab1`` file.
    Type ``A`` when the folder exists in exact case, else ``B``.
    """
    direct = entries.filter(F.expr("sample IS NOT NULL AND instr(rel_path, '/') = 0"))
    agg = direct.groupBy("batch", "sample").agg(
        F.expr("bool_or(rel_path = '' AND is_dir) AS __is_sample"),
        F.expr(f"bool_or(rel_path != '' AND is_dir AND lower(name) = '{REFERENCE_ANALYSIS}') AS has_ref"),
        F.expr(f"bool_or(rel_path != '' AND NOT is_dir AND {IS_TRACE}) AS has_ab1"),
        F.expr(f"bool_or(rel_path != '' AND is_dir AND name = '{REFERENCE_ANALYSIS}') AS __exact_ref"))
    return agg.filter("__is_sample").selectExpr(
        "batch", "sample", "has_ref", "has_ab1", "has_ref AND NOT has_ab1 AS gated",
        "IF(__exact_ref, 'A', 'B') AS sample_type")


def offered_files(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Files each non-gated sample offers, keeping the inventory path.

    The walk starts at ``reference_analysis`` for type A samples and at the
    sample folder for type B.  Any folder named exactly like a category on
    the way down -- the walk root included -- prunes its subtree.
    """
    files = entries.filter(F.expr("sample IS NOT NULL AND NOT is_dir"))
    open_samples = profiles.filter(F.expr("NOT gated")).select("batch", "sample", "sample_type")
    categories = ", ".join(f"'{c}'" for c in CATEGORY_FOLDERS)
    parents = "slice(split(rel_path, '/'), 1, size(split(rel_path, '/')) - 1)"
    # Folders from the walk root down to the file's parent, walk root included.
    walk = f"IF(sample_type = 'A', {parents}, concat(array(sample), {parents}))"
    keep = (f"(sample_type = 'B' OR startswith(rel_path, '{REFERENCE_ANALYSIS}/')) "
            f"AND NOT arrays_overlap({walk}, array({categories}))")
    return (files.join(open_samples, ["batch", "sample"], "inner").filter(F.expr(keep))
            .select("batch", "sample", "rel_path", "name", "path", "size", "mtime"))


def scope_files(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per offered file: batch, sample, rel_path, name, size, mtime."""
    return offered_files(entries, profiles).drop("path")


def _with_fasta_choice(offered: DataFrame) -> DataFrame:
    """Add ``__fasta_kept``: whether the file is a FASTA the sample delivers.

    The per-sample flags come from a partial aggregate keyed like the input,
    so joining them back reuses the input's partitioning.
    """
    flags = offered.filter(F.expr(FASTA_SURVIVES)).groupBy("batch", "sample").agg(
        F.expr(f"bool_or(instr({_LNAME}, 'assembly') > 0) AS __assembly"),
        F.expr(f"bool_or(instr({_LNAME}, 'insertseq') > 0) AS __insertseq"))
    kept = (f"{FASTA_SURVIVES} AND (NOT coalesce(__assembly AND __insertseq, false) "
            f"OR instr({_LNAME}, 'insertseq') > 0)")
    return (offered.join(flags, ["batch", "sample"], "left")
            .withColumn("__fasta_kept", F.expr(kept)).drop("__assembly", "__insertseq"))


def prefer_fasta(offered: DataFrame) -> DataFrame:
    """FASTA files a sample delivers.

    Names containing ``all`` or ``best`` (consensus aggregates) are dropped;
    if what remains has both an ``assembly`` and an ``insertseq`` name, only
    the ``insertseq`` names are kept.
    """
    return (_with_fasta_choice(offered.filter(F.expr(f"{_EXT} = 'fasta'")))
            .filter("__fasta_kept").drop("__fasta_kept"))


def _keys(df: DataFrame) -> DataFrame:
    return df.select("batch", "sample", "rel_path", "name")


def select_alignments(offered: DataFrame) -> DataFrame:
    return _keys(offered.filter(F.expr(IS_ALIGNMENT)))


def select_variants(offered: DataFrame) -> DataFrame:
    return _keys(offered.filter(F.expr(IS_VARIANT_TABLE)))


def select_qc(offered: DataFrame) -> DataFrame:
    return _keys(offered.filter(F.expr(IS_QC)))


def select_sequences(offered: DataFrame) -> DataFrame:
    chosen = _with_fasta_choice(offered.filter(F.expr(f"{_EXT} IN ('ab1', 'fasta')")))
    return _keys(chosen.filter(F.expr(f"{IS_TRACE} OR __fasta_kept")))


CATEGORY_SQL = (f"CASE WHEN {IS_ALIGNMENT} THEN 'Bam' WHEN {IS_VARIANT_TABLE} THEN 'Var' "
                f"WHEN {IS_TRACE} OR __fasta_kept THEN 'Sequence' WHEN {IS_QC} THEN 'QC' END")


def categorize(offered: DataFrame) -> DataFrame:
    """Tag offered files with their category (the four rules are disjoint)."""
    tagged = _with_fasta_choice(offered).withColumn("category", F.expr(CATEGORY_SQL))
    return tagged.filter(F.col("category").isNotNull()).drop("__fasta_kept")


def route_files(entries: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Stage 1 routing: one row per flat target ``(batch, sample, category, name)``.

    When several files of a sample and category share a base name, the one
    with the greatest ``rel_path`` wins (it is copied last).  The winner is
    picked by a partial aggregate, so no sample is sorted in one task.
    """
    profiles = profiles if profiles is not None else profile_samples(entries)
    tagged = categorize(offered_files(entries, profiles))
    routed = tagged.groupBy("batch", "sample", "category", "name").agg(
        F.expr("max(struct(rel_path, path, size, mtime)) AS w"))
    return routed.selectExpr("batch", "sample", "category", "name",
                             "w.rel_path AS rel_path", "w.path AS path", "w.size AS size", "w.mtime AS mtime")
