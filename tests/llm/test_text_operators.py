"""Operators on texts against plain versions, on small and odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from made_up_texts import ODD, prose
from tokenizers import Tokenizer

from labsort.llm import bpe, language_model, licences, packing, passages, quality_rules, secrets, toxicity, words
from labsort.llm.storage import new_path
from labsort.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_measures_and_policies(table):
    texts = [*ODD, prose(1, 80), prose(1, 80) + "\n" + prose(1, 80), "# " * 60 + prose(2, 60)]
    rows = {r["doc_id"]: r for r in quality_rules.ledger(table(texts)).withColumn("kept", quality_rules.passes("v2")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        times = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if times[x] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (rows[i]["n_words"], rows[i]["word_chars"], rows[i]["n_dup_lines"], rows[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    assert [rows[i]["kept"] for i in range(len(ODD), len(texts))] == [True, False, False]
    report = {r["rule"]: r for r in quality_rules.ablations(quality_rules.ledger(table(texts)), "v2").collect()}
    assert report["symbols"]["fails"] == 1 and report["few_words"]["fails"] == 8
    assert quality_rules.ledger(table([])).count() == 0


def test_repeated_passages_are_found_and_cut(table):
    passage = " ".join(prose(77, 60).split())
    texts = [*ODD, *(prose(100 + i, 90) + " " + passage + " " + prose(200 + i, 30) for i in range(4)), prose(9, 300),
             " ".join(prose(77, 60).split()[:40]) + " " + prose(10, 50)]
    docs = table(texts)
    found = passages.repeated_passages(docs).collect()
    holders = set(range(len(ODD), len(ODD) + 4))
    assert {(r["doc_id"], r["removed"]) for r in found} == {(i, i != min(holders)) for i in holders}
    for r in found:
        words = WORD.findall(texts[r["doc_id"]])[r["start_word"] : r["end_word"]]
        assert " ".join(words) == passage
    left = {r["doc_id"]: r for r in passages.without_repeats(docs).collect()}
    assert sum(passage in (r["text"] or "") for r in left.values()) == 1
    assert all(left[i]["text"] == texts[i] for i in left if i not in holders) and len(left) == len(texts)
    assert passages.repeated_passages(table([])).count() == 0


def test_a_document_keeps_one_passage_and_loses_another(table):
    first, second = (" ".join(prose(seed, 60).split()) for seed in (77, 78))
    texts = [prose(300, 70) + " " + first, f"{prose(301, 70)} {first} {prose(302, 70)} {second}", second + " " + prose(303, 70)]
    found = {(r["doc_id"], r["start_word"], r["end_word"], r["removed"]) for r in passages.repeated_passages(table(texts)).collect()}
    assert found == {(0, 70, 130, False), (1, 70, 130, True), (1, 200, 260, False), (2, 0, 60, True)}


def with_common_ending(passages_and_copies: list[tuple[int, int]], others: int) -> list[str]:
    """Texts whose shared passages all end in one phrase, which many other texts hold as well."""
    pool = " ".join(prose(500, 20_000).split())
    found = words.split(next(words.chunks(pa.array([pool]))))
    least = int(words.shingles(found, passages.ANCHOR_WORDS)[0].argmin())
    phrase = " ".join(pool.split()[least : least + passages.ANCHOR_WORDS])
    starts = [seed for seed, copies in passages_and_copies for _ in range(copies)] + list(range(10_000, 10_000 + others))
    texts = [f"{prose(seed, 42)} {phrase} {prose(40_000 + i, 45)}" for i, seed in enumerate(starts)]
    random.Random(1).shuffle(texts)
    return texts


def test_one_copy_stays_of_a_passage_that_ends_in_a_common_phrase(table):
    found = passages.repeated_passages(table(with_common_ending([(600, 40)], 400))).collect()
    assert Counter(r["removed"] for r in found) == {True: 39, False: 1}


def test_pairs_are_found_among_many_texts_with_their_last_words(table):
    found = passages.repeated_passages(table(with_common_ending([(700 + i, 2) for i in range(20)], 400))).collect()
    assert Counter(r["removed"] for r in found) == {True: 20, False: 20}


def test_bpe_agrees_with_the_tokenizer(table):
    r = random.Random(3)
    letters = "  aabehinorst\n\t\x1c\x85 　''0129é漢😀<|>"
    texts = [*ODD, *("".join(r.choices(letters, k=40)) for _ in range(300)), "a<|endoftext|> b"]
    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = bpe.decoded(bpe.encoded(table(texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert row["text"] == text


def test_bpe_of_very_long_words(table):
    r = random.Random(8)
    texts = ["".join(r.choices("aehinorst", k=100_000)), "a" * 100_000, "=" * 50_001, "the" * 30_000]
    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for row in bpe.encoded(table(texts), path).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode(texts[row["doc_id"]], add_special_tokens=False).ids


def test_packing_holds_every_token_once(table):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [*ODD, *(prose(i, 20 * i) for i in range(60))]
    rows = packing.pack(packing.pieces(table(texts), path)).collect()
    plain = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = b"".join(r["ids"] for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= packing.SEQUENCE
    assert packing.pack(packing.pieces(table([]), path)).count() == 0


def test_packing_plan_is_near_the_least_number_of_sequences():
    demand = np.bincount(np.random.default_rng(1).integers(0, 200, 50_000), minlength=packing.CLASSES)
    patterns = packing.plan(demand)
    assert (sum(n * p for n, p in patterns) == demand).all()
    assert all((p * np.arange(1, len(p) + 1)).sum() <= len(p) for _, p in patterns)
    assert sum(n for n, _ in patterns) <= 1.01 * (demand * np.arange(1, len(demand) + 1)).sum() / len(demand) + 1


def test_secrets_are_scanned_once_per_blob_and_rule_version(spark, table):
    # Credentials made up for the test.
    key, hexed = "AKIA" + "Q" * 16, "0123456789abcdef" * 2
    texts = [*ODD, f"é {key} and token = '{hexed}' end", f"password: short secret=longenough1 {hexed}", f"é {key} and token = '{hexed}' end"]
    ledger = new_path(spark, "ledger")
    rows = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secrets.scan(table(texts), ledger).collect()}
    n = len(ODD)
    start = texts[n].index("token")
    assert rows[n] == rows[n + 2] == [("access", 2, 22), ("assign", start, start + 41), ("hex", start + 9, start + 41)]
    assert [k for k, _, _ in rows[n + 1]] == ["assign", "hex"] and not any(rows[i] for i in range(n))
    before = spark.read.parquet(ledger).count()
    secrets.scan(table(texts), ledger).count()
    assert spark.read.parquet(ledger).count() == before
    newer = [rule._replace(version=2) if rule.kind == "hex" else rule for rule in secrets.RULES]
    again = {r["doc_id"]: len(r["spans"]) for r in secrets.scan(table(texts), ledger, newer).collect()}
    assert again == {i: len(s) for i, s in rows.items()}
    assert {tuple(r["scanned"]) for r in spark.read.parquet(ledger).collect() if len(r["scanned"]) == 1} == {("hex@2",)}
    hidden = {r["doc_id"]: r["text"] for r in secrets.redacted(table(texts), ledger).collect()}
    assert hidden[n] == "é [secret] and [secret]' end" and hidden[0] is None


def test_whole_private_keys_and_cloud_keys_are_hidden(spark, table):
    # Keys made up for the test.
    body = "\n".join(["QUJD" * 16] * 3)
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    cases = {f"a {begin}\n{body}\nQQ==\n{end} b": "a [secret] b",
             f"a {begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{body}\n{end}\nb": "a [secret]\nb",
             f"{begin}\n{body}\nQQ==\nThe rest is prose - and stays.": "[secret]\nThe rest is prose - and stays.",
             f"{begin}\\n{'QUJD' * 16}\\n{end}": "[secret]", f"{begin} is how a key begins.": "[secret] is how a key begins.",
             f"{begin}\n{body}\n{begin}\n{body}\n{end}.": "[secret]\n[secret].",
             f"{begin}\n" + "\n".join(["QUJD" * 16] * 20_000): "[secret]",
             f"aws_secret_access_key = {'Ab1/' * 10} b": "aws_[secret] b", "The secret key: patience": "The secret key: patience"}
    docs = table([*cases, *ODD], ids=[7] * 2 + list(range(100, 98 + len(cases) + len(ODD)))).withColumnRenamed("rank", "spans")
    rows = secrets.redacted(docs, new_path(spark, "ledger")).collect()
    assert Counter(r["text"] for r in rows) == Counter([*cases.values(), *ODD])
    assert all(r["spans"] == 1 and r["n_chars"] == len(r["text"] or "") for r in rows)
    assert secrets.redacted(table([]), new_path(spark, "ledger")).count() == 0


def test_perplexity_keeps_prose_and_drops_noise(spark, table):
    texts = [prose(i, 120) for i in range(120)] + ["".join(random.Random(i).choices("#%&|QXZ{}", k=600)) for i in range(5)] + ODD[:3]
    rows = {r["doc_id"]: r for r in language_model.scored(table(texts), spark.range(60).withColumnRenamed("id", "doc_id")).collect()}
    assert all(rows[i]["kept"] for i in range(120)) and not any(rows[i]["kept"] for i in range(120, 127))
    assert rows[125]["perplexity"] is None


def test_a_language_without_trusted_texts_keeps_its_ordinary_documents(spark):
    other = str.maketrans("abdeiklmnorstu", "абдеіклмнорсту")
    docs = [(i, prose(i, 120), "en") for i in range(100)] + [(i, prose(i, 120).translate(other), "uk") for i in range(100, 150)]
    table = spark.createDataFrame([*docs, (150, "#%&|QXZ{}" * 60, "uk")], "doc_id long, text string, lang string")
    dropped = language_model.scored(table, spark.range(100).withColumnRenamed("id", "doc_id")).where("not kept and doc_id >= 100")
    assert [row["doc_id"] for row in dropped.collect()] == [150]


def test_toxicity_on_held_out_texts(spark, table):
    texts = [prose(i, 60) + (" vile brute " if i % 3 == 0 else " ") + prose(1000 + i, 20) for i in range(400)] + ODD
    docs = table(texts)
    labelled = docs.where("doc_id < 300").selectExpr("doc_id", "text", "int(doc_id % 3 = 0) as toxic")
    scores = {r["doc_id"]: r["score"] for r in toxicity.scores(docs, toxicity.train(labelled)).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 == 0) for i in range(300, 400)) >= 95
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)


def test_licence_notices(table):
    texts = [prose(i, 60) for i in range(20)] + [
        prose(50, 20) + "\nReleased under the MIT License.\n", "Licensed under CC BY-NC 4.0.", "The licensed plumber came."] + ODD
    rows = {r["doc_id"]: r["family"] for r in licences.find_notices(table(texts)).collect()}
    assert rows == {20: "mit", 21: "cc-by-nc", 22: "unknown"}


def test_licence_notices_without_telling_words_or_over_lines(table):
    texts = [prose(i, 60) for i in range(20)] + [
        "Offered under CC BY-SA 4.0", "Redistribution and use in source and binary forms,\nwith or without modification, are permitted",
        "you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published\n"
        "by the Free Software Foundation, either version 3"]
    found = {(r["doc_id"], r["paragraph"], r["family"]) for r in licences.find_notices(table(texts)).collect()}
    assert {(20, 0, "cc-by-sa"), (21, 0, "bsd"), (22, 0, "gpl-3.0")} <= found


def test_perplexity_sums_the_weights_of_every_gram(spark, table, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 200)
    monkeypatch.setattr(language_model, "SHARD_GRAMS", 100)
    monkeypatch.setattr(language_model, "BLOCKS_AT_ONCE", 2)
    texts = [f"the quick fox number {i} sat by the old river é" for i in range(30)] + ["", None, "x", "zzz qqq 東京"]
    weights = language_model.train(table(texts[:20]))
    known = {(r["size"], r["gram"]): r["weight"] for r in weights.collect()}
    found = {r["doc_id"]: r["perplexity"] for r in language_model.perplexities(table(texts), weights).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        if not text:
            assert found[i] is None
            continue
        data = bytes(5) + b"\0" + text.encode() + b"\1"
        total = sum(known.get((k, int.from_bytes(data[end - k : end], "big")), 0.0)
                    for end in range(6, len(data) + 1) for k in range(1, 7))
        n = len(text.encode()) + 1
        assert found[i] == pytest.approx(math.exp(-total / n - known[0, 0] + math.log(256)), rel=1e-4)


def test_windows_that_do_not_repeat_are_not_stored(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    earlier = set(os.listdir(root))
    docs = spark.range(200).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 600), n -> sha1(concat(id, '/', n))), ' ') AS text")
    assert passages.repeated_passages(docs).count() == 0
    new = [os.path.join(at, name) for table in set(os.listdir(root)) - earlier
           for at, _, names in os.walk(os.path.join(root, table)) for name in names]
    assert sum(map(os.path.getsize, new)) < 8 * 200 * 550 / 2


def test_texts_of_a_block_are_sent_compressed():
    texts = ["the same few words " * 300, None, "other words " * 300]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": texts, "lang": ["en", None, "de"], "block": [1, 0, 1]})
    packed = pa.Table.from_batches(language_model._packed_texts(iter([batch])))
    assert packed["block"].to_pylist() == [0, 1] and packed.nbytes < 5000
    rows = [row for part in language_model._unpacked_texts(packed) for row in part.to_pylist()]
    assert [(r["doc_id"], r["text"], r["lang"]) for r in rows] == [(2, None, None), (1, texts[0], "en"), (3, texts[2], "de")]
