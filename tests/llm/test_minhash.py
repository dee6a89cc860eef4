"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from made_up_texts import ODD, prose

from labsort.llm import minhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups_by_all_pairs(texts, width, percent):
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [minhash.BLOCK_SETS, 3])
def test_near_duplicates_against_all_pairs(table, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SETS", block)
    r = random.Random(11)
    texts = [*ODD, "Two WORDS", "É漢字 😀 x"]
    for family in range(6):
        base = prose(family, 220).split(" ")
        for _ in range(14):
            copy = base.copy()
            for _ in range(r.randint(0, 9)):
                copy[r.randrange(len(copy))] = "changed" + str(r.randrange(10**6))
            texts.append(" ".join(copy))
    found = [tuple(row) for row in minhash.near_duplicates(table(texts), percent=85).collect()]
    assert len(found) == len(texts) and set(found) == groups_by_all_pairs(texts, 5, 85)


def test_a_large_family_just_below_the_threshold_stays_apart(table):
    # Made-up copies that each keep 78 % or so of the base's shingles, among them two close pairs.
    base, r = prose(8, 400).split(), random.Random(5)
    texts = []
    for _ in range(120):
        copy = base.copy()
        for at in r.sample(range(20), 10):
            copy[at * 20 + 7] = "changed" + str(r.randrange(10**6))
        texts.append(" ".join(copy))
    texts += [texts[40] + " one more", texts[77] + " one more"]
    found = [tuple(row) for row in minhash.near_duplicates(table(texts), percent=85).collect()]
    assert set(found) == groups_by_all_pairs(texts, 5, 85) and sum(kept for *_, kept in found) > 100


def test_chains_of_small_changes_are_one_group(table):
    # Each text differs from the next by a few words; the ends share nothing.
    words = prose(3, 1200).split()
    texts = [" ".join(words[i * 20 : i * 20 + 400]) for i in range(30)]
    assert {row["component_id"] for row in minhash.near_duplicates(table(texts)).collect()} == {0}


def test_no_documents_give_no_rows(table):
    assert minhash.near_duplicates(table([])).count() == 0
