"""Column expressions for the text rules of the service.

The service compares names with Java string semantics, which differ from the
obvious Spark functions in small ways (``trim`` keeps tabs, ``LIKE`` treats
``_`` as a wildcard, ``split`` keeps trailing empty cells).  Each helper here
states the rule it implements.  Helpers come in two forms: ``*_sql`` returns
Spark SQL text over a column expression, and the plain name returns a
``Column``.  All of them are built-in expressions, so they stay inside
whole-stage code generation, and building one costs a single call into the
JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text after the last dot, unless that dot is the first character.
EXTENSION_PATTERN = r"(?s)^.+\.([^.]*)\z"
# Characters at or below U+0020 at either end (what Java's String.trim removes).
EDGE_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# A cell that ends in a comma; commas inside quotes belong to it.
QUOTED_CELL_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
# Only Java white space (Character.isWhitespace): no-break spaces do not count.
BLANK_PATTERN = r"^\p{javaWhitespace}*\z"

LONG_MAX = "9223372036854775807"
LONG_MIN = "-9223372036854775808"


def raw(text: str) -> str:
    """A Spark SQL raw string literal (backslashes kept as written)."""
    if "'" in text:
        raise ValueError("raw literal may not contain a quote")
    return f"r'{text}'"


def quoted(text: str) -> str:
    """A Spark SQL string literal for arbitrary text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def extension_sql(name: str) -> str:
    return f"lower(regexp_extract({name}, {raw(EXTENSION_PATTERN)}, 1))"


def java_trim_sql(value: str) -> str:
    return f"regexp_replace({value}, {raw(EDGE_CONTROL_PATTERN)}, '')"


def is_blank_sql(value: str) -> str:
    return f"({value} IS NULL OR {value} RLIKE {raw(BLANK_PATTERN)})"


def number_text_sql(n: str) -> str:
    """Text of a spreadsheet number.

    A whole number prints as a 64-bit integer without ``.0`` (clamped to the
    signed 64-bit range); any other number prints as the shortest decimal
    that reads back as the same double, in Java's notation (``1.5``,
    ``1.0E-4``, ``1.23456789E7``).
    """
    # Doubles beyond the 64-bit range are all whole numbers; test them first,
    # since floor() itself returns a 64-bit integer.
    return (f"CASE WHEN {n} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN isnan({n}) THEN 'NaN' "
            f"WHEN {n} >= 9.223372036854775807E18D THEN '{LONG_MAX}' "
            f"WHEN {n} <= -9.223372036854775808E18D THEN '{LONG_MIN}' "
            f"WHEN {n} = floor({n}) THEN CAST(try_cast({n} AS BIGINT) AS STRING) "
            f"ELSE CAST({n} AS STRING) END")


def date_text_sql(ts: str, session_time_zone: str = "UTC") -> str:
    """``Date.toString()`` of an instant shown in UTC: ``Tue Mar 03 00:00:00 UTC 2026``."""
    wall = f"convert_timezone({quoted(session_time_zone)}, 'UTC', CAST({ts} AS TIMESTAMP_NTZ))"
    return (f"concat(date_format({wall}, 'EEE MMM dd HH:mm:ss'), ' UTC ', "
            f"date_format({wall}, 'yyyy'))")


def iso_local_text_sql(ts: str) -> str:
    """ISO text of a zone-less date-time as Java prints it.

    ``2026-03-14T10:15:02.123456``: the fraction has 3 or 6 digits and is left
    out when zero; seconds are left out too when both are zero.
    """
    minutes = f"date_format({ts}, \"yyyy-MM-dd'T'HH:mm\")"
    seconds = f"date_format({ts}, 'ss')"
    micros = f"date_format({ts}, 'SSSSSS')"
    return (f"CASE WHEN {ts} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN {micros} = '000000' AND {seconds} = '00' THEN {minutes} "
            f"WHEN {micros} = '000000' THEN concat({minutes}, ':', {seconds}) "
            f"WHEN endswith({micros}, '000') THEN concat({minutes}, ':', {seconds}, '.', substring({micros}, 1, 3)) "
            f"ELSE concat({minutes}, ':', {seconds}, '.', {micros}) END")


def bare_comma_cells_sql(line: str) -> str:
    """Cells of a CSV line split on every comma, quotes meaning nothing.

    Trailing commas are removed first and each cell is trimmed of characters
    at or below U+0020.  A line of commas only has no cells, an empty line one
    empty cell.
    """
    stripped = f"regexp_replace({line}, {raw(',+\\z')}, '')"
    cells = f"transform(split({stripped}, ',', -1), c -> {java_trim_sql('c')})"
    return f"IF({line} != '' AND {stripped} = '', CAST(array() AS ARRAY<STRING>), {cells})"


def quoted_comma_cells_sql(line: str) -> str:
    """Cells of a CSV line whose quoted parts may hold commas.

    Each cell is trimmed of characters at or below U+0020 and then loses the
    quotes around it; doubled quotes inside mean one.
    """
    cells = f"regexp_extract_all(concat({line}, ','), {raw(QUOTED_CELL_PATTERN)}, 1)"
    bare = "replace(substring(c, 2, char_length(c) - 2), '\"\"', '\"')"
    enclosed = "char_length(c) > 1 AND startswith(c, '\"') AND endswith(c, '\"')"
    return f"transform(transform({cells}, c -> {java_trim_sql('c')}), c -> IF({enclosed}, {bare}, c))"
