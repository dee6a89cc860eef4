"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, n int"


@pytest.fixture
def table(spark):
    """Documents from texts; the columns rank and n clash with names used inside operators."""
    def build(texts: list[str | None], ids: list[int] | None = None):
        rows = [(i, t, None if i % 3 else "en", "s", len(t or ""), 1, 2)
                for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, SCHEMA)
    return build
