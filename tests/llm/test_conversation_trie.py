"""The conversation trie against a plain walk over made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from labsort.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, first string"


def plain_nodes(turns, more=()):
    chats = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in turns:
        chats[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    chats = {c: [t[1:] for t in sorted(rows)] for c, rows in chats.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(chats):
        for depth in range(len(chats[conv]) + 1):
            members[tuple(chats[conv][:depth])].append(conv)
            if depth:
                children[tuple(chats[conv][: depth - 1])].add(tuple(chats[conv][:depth]))
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * size + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(chats[c]) == len(node))
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                  len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("cell_bits", [conversation_trie.CELL_BITS, (15, 15)])
def test_nodes_of_chats_with_shared_openings(spark, monkeypatch, cell_bits):
    # Made-up chats: few different turns, so that openings branch and repeat.
    r = random.Random(4)
    turns = []
    for conv in range(150):
        for turn in range(r.randint(1, 7)):
            turns.append((conv, turn, r.choice(["user", "assistant"]) if turn > 1 else "user", r.choice(["Hi", "é漢", "", None])))
    turns += [(200, None, None, "early"), (200, 3, "user", "late"), (200, 3, "user", "late"), (200, 3, "assistant", "x")]
    turns += [(c, t, "user", f"turn {t}") for c in range(300, 340) for t in range(3)]
    turns += [(400, t, "user", f"long {t}") for t in range(9000)]
    more = [1, 900, 901]
    monkeypatch.setattr(conversation_trie, "CELL_BITS", cell_bits)
    table = spark.createDataFrame([(*row, 7, "clash") for row in turns] + [(None, 1, "user", "no chat", 7, "")], SCHEMA)
    known = spark.createDataFrame([(c,) for c in more], "conv_id long")
    found = [tuple(row) for row in conversation_trie.prefix_nodes(table, known).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_nodes(turns, more)


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
