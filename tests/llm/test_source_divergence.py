"""Differences between sources against a plain count of all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from made_up_texts import ODD

from labsort.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term int, number string"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_divergence(docs, least, top):
    counts, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((x or "" for x in doc) for doc in docs):
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        counts[lang, source].update(found)
        holders[lang].update(set(found))
        sources[lang].add(source)
    rows = set()
    for lang, names in sources.items():
        kept = [t for t, n in holders[lang].items() if n >= least]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1000000000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in names - {s}]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))),
                                ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                rows |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return rows


@pytest.mark.parametrize("block, cells, levels", [(64, 1 << 21, (4, 8)), (2, 40, (1, 3, 12)), (3, 1 << 21, ())])
def test_divergence_against_a_plain_count(spark, monkeypatch, block, cells, levels):
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", block)
    monkeypatch.setattr(source_divergence, "TABLE_CELLS", cells)
    r = random.Random(3)
    terms = ["".join(r.choices("abcDEé漢", k=r.randint(1, 12))) for _ in range(60)]
    docs = [(" ".join(r.choices(terms, k=r.randint(0, 40))) + r.choice(["", ".", "2nd", "x_y"]),
             r.choice(["en", "de", None]), r.choice(["a", "b", "B", "c", "é", None])) for _ in range(160)]
    docs += [(text, "en", "odd") for text in ODD] + [("rare words only", "xx", s) for s in ("a", "b")] + [(None, "en", "none")]
    table = spark.createDataFrame([(i, *doc, 1, "clash") for i, doc in enumerate(docs)], SCHEMA)
    found = [tuple(row) for row in source_divergence.divergence(table, least=6, top=4, levels=levels).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(docs, 6, 4)


def test_no_documents_give_no_rows(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).count() == 0
