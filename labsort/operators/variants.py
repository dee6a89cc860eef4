"""Variant calls of delivered CSV files as one typed table.

The files come from several tools: column order and case vary, cells may be
quoted, and some lines are damaged.  Every line becomes a call or a reject
with its reason, and every file that cannot be read becomes a reject too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsort.functions.text import quoted_comma_cells_sql, raw
from labsort.operators.delivery import delivered_texts
from labsort.session import shared
from labsort.sources.text import LINES_SQL

FIELDS = ["pos", "ref", "alt", "depth", "freq", "note"]
KEYS = ["batch", "sample", "name", "line_no"]
WHOLE_NUMBER = r"^[0-9]{1,18}\z"
DECIMAL = r"^[0-9]+([.][0-9]+)?\z"

KIND = "CASE WHEN instr(lower(name), '_filtered') > 0 THEN 'filtered' WHEN instr(lower(name), '_raw') > 0 THEN 'raw' END"
REASON = (f"CASE WHEN __open THEN 'unclosed_quote' WHEN coalesce(NOT pos RLIKE {raw(WHOLE_NUMBER)}, true) THEN 'bad_pos' "
          f"WHEN NOT depth RLIKE {raw(WHOLE_NUMBER)} THEN 'bad_depth' WHEN NOT freq RLIKE {raw(DECIMAL)} THEN 'bad_freq' END")


def read_calls(tree: DataFrame, contents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(calls, rejects)`` of the CSV files in the Var folders of sorted batches.

    Line 1 names the columns, in any case and order; of equal names the first
    counts.  Missing and empty cells are null, and lines without any content
    are neither calls nor rejects.  Both come from one stored table, so that
    the files are read and split once.
    """
    texts, unreadable = delivered_texts(tree, contents, "Var", "csv")
    lines = (texts.withColumn("__lines", F.expr(LINES_SQL))
             .selectExpr("batch", "sample", "name", f"transform({quoted_comma_cells_sql('__lines[0]')}, c -> lower(c)) AS __names",
                         "posexplode(slice(__lines, 2, greatest(size(__lines) - 1, 0))) AS (__pos, line)")
             .withColumn("__cells", F.expr(quoted_comma_cells_sql("line")))
             .withColumn("__open", F.expr("regexp_count(line, '\"') % 2 = 1"))
             .filter("__open OR exists(__cells, c -> c != '')"))
    cells = [f"nullif(get(__cells, CAST(array_position(__names, '{f}') AS INT) - 1), '') AS {f}" for f in FIELDS]
    parsed = (lines.selectExpr("batch", "sample", "name", "CAST(__pos + 2 AS BIGINT) AS line_no", "line", "__open", *cells)
              .withColumn("reason", F.expr(REASON))
              .selectExpr(*KEYS, "IF(reason IS NOT NULL, line, NULL) AS line", "reason", *FIELDS))
    parsed = shared(parsed.unionByName(unreadable.select("batch", "sample", "name", "reason"), allowMissingColumns=True))
    calls = parsed.filter("reason IS NULL").selectExpr(
        "batch", "sample", "name", f"{KIND} AS kind", "line_no", "CAST(pos AS BIGINT) AS pos", "ref", "alt",
        "CAST(depth AS BIGINT) AS depth", "CAST(freq AS DOUBLE) AS freq", "note")
    return calls, parsed.filter("reason IS NOT NULL").select(*KEYS, "line", "reason")
