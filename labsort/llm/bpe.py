"""Byte-level BPE as a deterministic automaton that reads tokens.

The automaton accepts exactly the token sequences that BPE produces.  It starts
with single bytes that may follow each other freely; then each merge of ``u``
and ``v`` adds a gadget: a state for the merged token that is entered like
``u`` and left like ``v`` as both stood before, while the move from ``u`` to
``v`` goes.  Whether a token may follow another is read off the gadgets when a
pair first occurs and kept in the transition table.

Since one path only leads to each place in a word, a place from which the walk
cannot go on is never tried again.  Decoding emits the bytes on the arcs.

Null and empty texts have no tokens.  Repeated rows each get a result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Words whose encoding a worker process remembers (about 200 MB).
REMEMBERED = 800_000
#: Bytes of the longest word that is remembered.
REMEMBERED_BYTES = 200
ALWAYS = 1 << 30


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a vocabulary file: printable ones for themselves."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Automaton(dict):
    """Transitions by token, and the encodings of the words met so far (word to packed ids)."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.labels |= {i: t.encode() for t, i in self.special.items()}
        self.tokens = {label: i for i, label in self.labels.items() if i not in self.special.values()}
        size = max(self.labels) + 1
        self.born, self.halves, self.merged_at = [-1] * size, [(0, 0)] * size, {}
        vocab = spec["model"]["vocab"]
        for rank, merge in enumerate(spec["model"]["merges"]):
            u, v = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = vocab[u], vocab[v], vocab[u + v]
            if not self.may_follow(left, right, rank):
                del self.tokens[self.labels[token]]
            self.born[token], self.halves[token] = rank, (left, right)
            self.merged_at[left, right] = rank
        self.longest = max(map(len, self.tokens))
        self.moves: dict[tuple[int, int], bool] = {}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def may_follow(self, state: int, token: int, before: int = ALWAYS) -> bool:
        """Whether ``token`` can come after ``state`` once all merges before a rank have been added."""
        while True:
            if self.merged_at.get((state, token), ALWAYS) < before:
                return False
            entered, left = self.born[token], self.born[state]
            if entered < 0 and left < 0:
                return True
            if left > entered:
                before, state = min(before, left), self.halves[state][1]
            else:
                # Merges run from left to right, so one that starts further left comes first.
                before, token = min(before, entered + 1), self.halves[token][0]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
            self.moves.clear()
        data = word.encode()
        ids = self._walk(data)
        if len(data) <= REMEMBERED_BYTES:
            self[word] = ids
        return ids

    def _walk(self, word: bytes) -> bytes:
        if (whole := self.tokens.get(word)) is not None:
            return whole.to_bytes(4, "little")
        tokens, moves, labels, size, longest = self.tokens, self.moves, self.labels, len(word), self.longest
        path, at, end, dead = [], 0, min(longest, size), set()
        while at < size:
            while end > at:
                token = tokens.get(word[at:end])
                if token is not None and end not in dead:
                    if not path:
                        break
                    pair = path[-1], token
                    fits = moves.get(pair)
                    if fits is None:
                        fits = moves[pair] = self.may_follow(*pair)
                    if fits:
                        break
                end -= 1
            if end > at:
                path.append(token)
                at, end = end, min(end + longest, size)
            else:  # nothing can follow here: take a shorter token before
                dead.add(at)
                end = at - 1
                at -= len(labels[path.pop()])
        return np.array(path, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.split_special.split(text) if self.split_special else [text]
        if len(parts) == 1:
            return b"".join(map(self.__getitem__, WORDS.findall(text)))
        return b"".join(self.special[p].to_bytes(4, "little") if i % 2 else b"".join(map(self.__getitem__, WORDS.findall(p)))
                        for i, p in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _automaton(tokenizer_json: str) -> Automaton:
    """One automaton for all tasks of a worker process, with the words it has met."""
    return Automaton(tokenizer_json)


def _encode(tokenizer) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _automaton(tokenizer.value).encode
        for part in _parts(batches):
            ids = [encode(text) if text else b"" for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])
    return run


def _decode(tokenizer) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _automaton(tokenizer.value).decode
        for part in _parts(batches):
            texts = [decode(ids) if ids else "" for ids in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
    return run


def _parts(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _shared(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoded(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and ids: the token ids of each text, packed as little-endian unsigned 32-bit integers."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_encode(_shared(docs.sparkSession, tokenizer_file)), "doc_id long, ids binary")


def decoded(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows that ``encoded`` gives, with the text of their ids."""
    return tokens.select("doc_id", "ids").mapInArrow(
        _decode(_shared(tokens.sparkSession, tokenizer_file)), "doc_id long, ids binary, text string")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    The tokenizer file is by default ``byte_bpe_50k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = encoded(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file)
    return decoded(tokens, tokenizer_file).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
