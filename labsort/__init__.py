"""labsort: sorting and delivery of DNA sequencing results as Spark jobs.

Uploaded result folders are treated as a file inventory table and lab
spreadsheets as a cell table.  Every step of the service -- waiting for an
upload to settle, routing each sample's files into Bam / Var / Sequence / QC,
matching samples to manifest rows, plates and customer orders, measuring
sequence lengths, merging variant tables and writing reports, bundles and a
task history -- is a DataFrame operator over all batches at once, with batch
and Structured Streaming entry points.

Subpackages:

* ``functions``  -- column expressions with the exact text rules of the service
* ``sources``    -- table loading and readers of real folders, ZIPs, workbooks, text
* ``operators``  -- relational steps (routing, manifest, delivery, readiness, task log)
* ``sinks``      -- distributed writers of trees, workbooks and ZIP bundles
* ``plans``      -- whole stage 1 / stage 2 jobs built from the operators
* ``streaming``  -- incremental versions of the jobs
* ``jobs``       -- one ``(spark, tables_dir)`` function per named query
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
