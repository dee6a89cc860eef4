"""Quality by perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over bytes, so it needs
no vocabulary and reads any script.  Each n-gram is packed into one integer:
its history and its shorter forms are shifts and masks of it, and all counts,
discounts and back-off weights are sums and joins over tables sharded by those
integers.  The counts cover all trusted text.

A text's log-probability is a sum of one weight per byte and order.  Texts are
dealt into blocks; the distinct n-grams of a block are joined with the weights,
which are sharded by the last three bytes, and the sums return to the block.
Every n-gram of the trusted text counts, and no task holds more than a shard.

A document passes if its perplexity is at most the limit of its language: a
quantile of the trusted documents that were left out of the counts, times a
margin that is wider for short texts.  The model has hardly seen a language
with few such documents, so its limit is the same quantile of all its own
documents.  Null and empty texts have no perplexity and fail.  Repeated rows
each get a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labsort.llm import words as w
from labsort.llm.storage import stored

ORDER = 6
#: Bytes of text that are scored together; more share more n-grams but need more memory.
BLOCK_BYTES = 1 << 24
#: Cells of the tables that a task finds the n-grams of a block with.
CELL_BITS = 22
#: Weights in a shard, on average.
SHARD_GRAMS = 1 << 20
#: Blocks that share one copy of a shard; each further set of blocks gets its own.
BLOCKS_AT_ONCE = 512
BEGIN, END = 0, 1
SCORES = pa.schema({"doc_id": pa.int64(), "lang": pa.string(), "n_bytes": pa.int64(), "perplexity": pa.float64()})
#: One trusted document in so many sets the limits instead of the counts.
HELD_BACK = 5
QUANTILE = 0.95
#: A language with fewer held-back documents takes its limit from all its documents.
LEAST_HELD_BACK = 5
MARGIN = 1.15
#: A short text's perplexity varies more: its limit grows by exp(SLACK / sqrt(bytes)).
SLACK = 2.5


def _grams(texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The packed n-gram that ends at each byte, and where each text begins.

    Every text is led by one begin mark with its own n-gram and closed by an end mark.
    """
    n, pad = len(texts), ORDER
    size = np.diff(texts.offsets)
    first = np.concatenate([[0], np.cumsum(size + 2)])
    text = np.repeat(np.arange(n), size)
    data = np.zeros(len(texts.data) + n * (pad + 1) + pad, np.uint8)
    data[pad + np.arange(len(texts.data)) + text * (pad + 1)] = texts.data
    data[pad + texts.offsets[1:] + np.arange(n) * (pad + 1)] = END
    grams = np.zeros(len(data), np.uint64)
    for k in range(ORDER):
        grams[k:] |= data[: len(data) - k].astype(np.uint64) << np.uint64(8 * k)
    own = np.ones(len(data), bool)
    own[: pad - 1] = False
    at = pad + texts.offsets[1:] + np.arange(n) * (pad + 1)
    for k in range(1, pad):
        own[at + k] = False
    own[at[-1] + 1 :] = False
    return grams[own], first


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in w.chunks(batch.column(0)):
            grams, first = _grams(texts)
            grams = np.delete(grams, first[:-1])
            gram, n = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], ["gram", "n"])


def _discounted(counts: DataFrame) -> tuple[Column, Column]:
    """A count after its discount, and the discount mass of a history (an aggregate)."""
    of = counts.agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    share = of["n1"] / max(of["n1"] + 2 * of["n2"], 1)
    cut = [min(max(k - (k + 1) * share * of[f"n{k + 1}"] / of[f"n{k}"], 0.1), k) if of[f"n{k}"] else 0.5 * k
           for k in (1, 2, 3)]
    taken = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
    return F.col("n") - taken, F.sum(taken)


def train(trusted: DataFrame, text_col: str = "text") -> DataFrame:
    """Weights of all n-grams of trusted text: size, gram and weight.

    The log-probability of a text is the sum of the weights of every n-gram,
    of each size, that ends at one of its bytes, plus log(1/256) per byte.
    """
    counts = stored(trusted.select(F.col(text_col).alias("text")).mapInArrow(_count, "gram long, n long")
                    .groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    levels = {ORDER: counts}
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << 8 * size) - 1)
        levels[size] = stored(levels[size + 1].groupBy(shorter.alias("gram")).agg(F.count("*").alias("n")), "gram-counts")
    lower, weights = None, []
    for size in range(1, ORDER + 1):
        left, mass = _discounted(levels[size])
        history = F.shiftright("gram", 8)
        backoff = levels[size].groupBy(history.alias("history")).agg(
            F.sum("n").alias("total"), (mass / F.sum("n")).alias("backoff"))
        seen = levels[size].withColumn("history", history).join(backoff, "history")
        if lower is None:
            seen = seen.withColumn("base", F.lit(1 / 256))
        else:
            seen = (seen.withColumn("shorter", F.col("gram").bitwiseAND((1 << 8 * (size - 1)) - 1))
                    .join(lower.select(F.col("gram").alias("shorter"), F.col("p").alias("base")), "shorter"))
        rest = F.col("backoff") * F.col("base")
        seen = stored(seen.select("gram", "n", (left / F.col("total") + rest).alias("p"), rest.alias("rest")), "gram-odds")
        weights.append(seen.select(F.lit(size).alias("size"), "gram", F.log(F.col("p") / F.col("rest")).alias("weight")))
        # What a history gives away is due at each byte that follows it.
        weights.append(backoff.select(F.lit(size - 1).alias("size"), F.col("history").alias("gram"),
                                      F.log("backoff").alias("weight")))
        lower = seen
    every = weights[0]
    for more in weights[1:]:
        every = every.unionByName(more)
    return every.groupBy("size", "gram").agg(F.sum("weight").alias("weight"))


def _packed_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a batch that go to one block, compressed together: they are shuffled and lie on disk like that."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        own = batch["block"].to_numpy()
        order = np.argsort(own, kind="stable")
        blocks, first = np.unique(own[order], return_index=True)
        rows, packed = batch.select(["doc_id", "text", "lang"]), []
        for part in np.split(order, first[1:]) if len(order) else []:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                stream.write_batch(rows.take(pa.array(part)))
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(packed, pa.binary())], ["block", "texts"])


def _unpacked_texts(block: pa.Table) -> Iterator[pa.RecordBatch]:
    for packed in block["texts"]:
        yield from pa.ipc.open_stream(packed.as_buffer())


def _shard(gram, shards: int):
    """Shard of an n-gram (numbers or a column): all its forms of three bytes and more share it."""
    if isinstance(gram, Column):
        return F.pmod(F.shiftright(gram.bitwiseAND(0xFFFFFF) * F.lit(2654435761), 16), F.lit(shards))
    return ((gram & np.uint64(0xFFFFFF)) * np.uint64(2654435761) >> np.uint64(16)).astype(np.int64) % shards


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _distinct(block: pa.Table, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a block of texts in order, and their places sorted by shard.

    Most n-grams are found in a table that keeps the first one of each cell;
    only those that want a taken cell are sorted.
    """
    table = np.zeros(1 << CELL_BITS, np.uint64)  # 0 is the begin mark's n-gram, which every text has.
    found = [np.zeros(1, np.uint64)]
    for part in _unpacked_texts(block):
        for texts in w.chunks(part["text"]):
            grams, _ = _grams(texts)
            cell = _cell(grams)
            free = np.flatnonzero(table[cell] == 0)
            table[cell[free]] = grams[free]
            found.append(np.unique(grams[table[cell] != grams]))
    grams = np.unique(np.concatenate([table[table > 0], *found]))
    return grams, np.argsort(_shard(grams, shards), kind="stable")


def _packed(grams: np.ndarray) -> bytes:
    """Sorted n-grams by byte place, highest places in runs, which compresses well."""
    return grams.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]


def _wanted(shards: int) -> Callable:
    """The distinct n-grams of a block, one row per shard."""
    def wanted(block: pa.Table) -> pa.Table:
        grams, order = _distinct(block, shards)
        grams = grams[order]
        shard, first = np.unique(_shard(grams, shards), return_index=True)
        parts = np.split(grams, first[1:])
        return pa.table({"block": pa.array([block["block"][0].as_py()] * len(shard), pa.int64()),
                         "shard": pa.array(shard), "grams": pa.array([_packed(x) for x in parts], pa.binary())})
    return wanted


def _weigh(short: np.ndarray) -> Callable:
    """Sum the weights of all forms of the wanted n-grams of a shard."""
    def weigh(wanted: pa.Table, weights: pa.Table) -> pa.Table:
        sums = []
        size, gram = weights["size"].to_numpy(), weights["gram"].to_numpy().view(np.uint64)
        weight = weights["weight"].to_numpy()
        forms = []
        for k in range(3, ORDER + 1):
            order = np.argsort(gram[size == k])
            forms.append((np.uint64((1 << 8 * k) - 1), gram[size == k][order], weight[size == k][order]))
        for packed in wanted["grams"]:
            grams = _unpacked(packed)
            total = short[(grams & np.uint64(0xFFFF)).astype(np.int64)]
            for mask, known, value in forms:
                if len(known):
                    at = np.minimum(np.searchsorted(known, grams & mask), len(known) - 1)
                    total = total + np.where(known[at] == grams & mask, value[at], 0)
            sums.append(total.astype(np.float32).tobytes())
        return pa.table({"block": wanted["block"], "shard": wanted["shard"], "sums": pa.array(sums, pa.binary())})
    return weigh


def _score(shards: int) -> Callable:
    """Add up the weights of each text of a block."""
    def score(block: pa.Table, weighed: pa.Table) -> pa.Table:
        grams, order = _distinct(block, shards)
        sums = np.empty(len(grams), np.float32)
        packed = weighed.sort_by("shard")["sums"]
        sums[order] = np.frombuffer(b"".join(x.as_py() for x in packed), np.float32)
        # A cell that one n-gram of the block wants holds its sum; the others are searched.
        cell = _cell(grams)
        table = np.zeros(1 << CELL_BITS, np.float32)
        table[cell] = sums
        table[np.bincount(cell, minlength=len(table)) > 1] = np.nan
        out = []
        for part in _unpacked_texts(block):
            for texts in w.chunks(part["text"]):
                own, first = _grams(texts)
                each = table[_cell(own)]
                unsure = np.flatnonzero(np.isnan(each))
                each[unsure] = sums[np.searchsorted(grams, own[unsure])]
                total = np.add.reduceat(each, first[:-1], dtype=np.float64)
                n = np.diff(first) - 1
                rows = part.slice(texts.first, len(texts))
                out.append(pa.table({"doc_id": rows["doc_id"], "lang": rows["lang"], "n_bytes": pa.array(n - 1),
                                     "perplexity": pa.array(np.exp(-total / n), mask=n == 1)}))
        return pa.concat_tables(out) if out else SCORES.empty_table()
    return score


def _short_weights(weights: DataFrame) -> np.ndarray:
    """Per last two bytes: the weights of the n-grams of up to two bytes (65,793 at most)."""
    rows = weights.where("size <= 2").select("size", "gram", "weight").toArrow()
    size, gram, weight = (rows[c].to_numpy() for c in ("size", "gram", "weight"))
    one, two = np.zeros(1 << 8), np.zeros(1 << 16)
    one[gram[size == 1]], two[gram[size == 2]] = weight[size == 1], weight[size == 2]
    return two + np.tile(one, 1 << 8)


def perplexities(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """doc_id, lang, n_bytes and perplexity per byte of each document."""
    weights = stored(weights, "gram-weights")
    empty = weights.where("size = 0").first()
    every_byte = (empty["weight"] if empty else 0.0) - np.log(256)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"))
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    shards = weights.count() // SHARD_GRAMS + 1
    copies = blocks // BLOCKS_AT_ONCE + 1

    texts = (texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
             .mapInArrow(_packed_texts, "block long, texts binary"))
    wanted = (texts.groupBy("block").applyInArrow(_wanted(shards), "block long, shard long, grams binary")
              .withColumn("copy", F.pmod("block", F.lit(copies))))
    sharded = (weights.where("size > 2").select("size", "gram", "weight", _shard(F.col("gram"), shards).alias("shard"))
               .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))))
    weighed = (wanted.groupBy("shard", "copy").cogroup(sharded.groupBy("shard", "copy"))
               .applyInArrow(_weigh(_short_weights(weights)), "block long, shard long, sums binary"))
    return (texts.groupBy("block").cogroup(weighed.groupBy("block"))
            .applyInArrow(_score(shards), "doc_id long, lang string, n_bytes long, perplexity double")
            .withColumn("perplexity", F.col("perplexity") * float(np.exp(-every_byte))))


def scored(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Perplexity of every document, the limit of its language, and whether it passes.

    ``trusted_ids`` (doc_id) names the documents whose text is trusted.
    """
    ids = trusted_ids.select("doc_id").where("doc_id is not null").distinct()
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_BACK)) == 0
    trusted = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").where(~held_back)
    scores = stored(perplexities(docs, train(trusted)), "perplexity")
    limit = F.percentile_approx("perplexity", QUANTILE, 1000) * MARGIN
    trusted_limits = (scores.join(ids.where(held_back), "doc_id", "left_semi").groupBy("lang")
                      .agg(F.when(F.count("*") >= LEAST_HELD_BACK, limit).alias("trusted")))
    limits = stored(scores.groupBy("lang").agg(limit.alias("own")).join(
        trusted_limits.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")), "left")
        .select(F.col("lang").alias("l"), F.coalesce("trusted", "own").alias("limit")), "limits")
    return (scores.join(limits, F.col("lang").eqNullSafe(F.col("l")), "left")
            .withColumn("limit", F.col("limit") * F.exp(SLACK / F.sqrt(F.col("n_bytes") + 1)))
            .select("doc_id", "lang", "n_bytes", "perplexity", "limit",
                    F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False)).alias("kept")))


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the documents labelled as good."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return scored(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels.where("quality = 1"))
