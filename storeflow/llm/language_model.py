"""Score texts with a byte-level context-tree weighting model learned from the corpus.

A text is read as its lower-cased words, joined by single spaces and closed by
a line end. Every byte is split into eight binary decisions. For each decision
the model keeps Krichevsky-Trofimov estimates after the last 0, 1, ... 5 bytes
and mixes them by the weights of context-tree weighting: how well each context
explained the training texts, compared with its longer contexts.

The model is never held in one place, so it grows with the corpus and leaves no
context out. Each task reads its texts in chunks and lists a chunk's distinct
contexts. Contexts that end in the same three bytes meet in one group, which
builds their part of the tree and sends every chunk the log probabilities it
asked for. In a large corpus many tasks share the chunks that ask one group.
Only the contexts of at most two bytes, whose number is bounded, are sent to
all workers. A node that no training text has is left out of the
mixture, and every decision's two probabilities still add up to one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm.words import hash_words, split_words
from storeflow.workspace import cut_lineage

DEPTH = 5
FOLDS, HELD_OUT_FOLD = 7, 2

# A context belongs to one of GROUPS groups by its last UPPER_DEPTH + 1 bytes.
GROUPS, UPPER_DEPTH = 256, 2
TREE = -1  # in place of a chunk's number: the row that holds a group's training contexts
CHUNK_BYTES, ROWS_AT_ONCE = 16_000_000, 100
CHUNKS_A_TASK = 512  # beyond this many chunks, several tasks answer for one group
SHARDS = 64
TEXT_BYTES_AT_ONCE = 2_000_000
SLOT_BITS = 21
FREQUENT_WORDS = 65_536

Level = tuple[np.ndarray, np.ndarray, np.ndarray]

END = b"\n"
U = np.uint64
SPREAD = U(0x9E3779B97F4A7C15)


def contexts(data: np.ndarray) -> np.ndarray:
    """For each byte from the sixth on: its context, nearest byte highest, then itself."""
    wide = data.astype(np.uint64)
    out = wide[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        out |= wide[DEPTH - back:len(wide) - back] << U(8 * (DEPTH + 1 - back))
    return out


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving the argument up by six."""
    product = np.log(x)
    for i in range(1, 6):
        product += np.log(x + i)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - product


SMALL = np.arange(4096)
SMALL_LOG_GAMMA = {shift: log_gamma(SMALL + shift) for shift in (0.5, 1.0)}


def count_log_gamma(counts: np.ndarray, shift: float) -> np.ndarray:
    """``log_gamma(counts + shift)``; most counts are small and looked up."""
    out = SMALL_LOG_GAMMA[shift][np.minimum(counts, len(SMALL) - 1)]
    large = np.flatnonzero(counts >= len(SMALL))
    out[large] = log_gamma(counts[large] + shift)
    return out


def nodes(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary nodes (context, bits so far) below contexts, with their counts of 0 and 1."""
    found, zeros, ones = [], [], []
    byte = keys & U(255)
    for bit in range(8):
        part = (keys & ~U(255)) | U(1 << bit) | (byte >> U(8 - bit))
        is_one = (byte >> U(7 - bit)) & U(1) == 1
        key, both = sum_by_key(part, np.stack([np.where(is_one, 0, counts), np.where(is_one, counts, 0)], axis=1))
        found.append(key)
        zeros.append(both[:, 0])
        ones.append(both[:, 1])
    key = np.concatenate(found)
    order = np.argsort(key)
    return key[order], np.concatenate(zeros)[order], np.concatenate(ones)[order]


def group_of(keys: np.ndarray) -> np.ndarray:
    """Group of each full-length context."""
    nearest = keys >> U(8 * (DEPTH - UPPER_DEPTH))
    return (nearest * SPREAD >> U(40)) % U(GROUPS)


def weigh(keys: np.ndarray, counts: np.ndarray, depth: int, top: int,
          below: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[dict[int, Level], tuple[np.ndarray, np.ndarray]]:
    """Finish the nodes for contexts from ``depth`` up to ``top`` bytes.

    ``below`` holds the parents' node keys and the log probability of all that
    lies under them. Returns for each depth the sorted nodes, their probability
    of a 1 and their weight against longer contexts; then what ``below`` is for
    the contexts above ``top``.
    """
    levels = {}
    while True:
        node, zeros, ones = nodes(keys, counts)
        estimate = (count_log_gamma(zeros, 0.5) + count_log_gamma(ones, 0.5)
                    - count_log_gamma(zeros + ones, 1.0) - np.log(np.pi))
        if below is None:
            stop, total = np.ones(len(node)), estimate
        else:
            longer = np.bincount(np.searchsorted(node, below[0]), below[1], len(node))
            total = np.logaddexp(estimate, longer) - np.log(2)
            stop = np.exp(estimate - np.log(2) - total)
        levels[depth] = node, (ones + 0.5) / (zeros + ones + 1), stop
        # The context's farthest byte lies just above the bits.
        below = ((node >> U(16)) << U(8) | node & U(255), total)
        if depth == top:
            return levels, below
        keys, counts = sum_by_key((keys >> U(16)) << U(8) | keys & U(255), counts)
        depth -= 1


class ContextTree:
    """Finished nodes of all depths, for the contexts of one group or of all."""

    def __init__(self, levels: dict[int, Level]):
        self.levels = levels

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of each byte after its context."""
        byte, total = keys & U(255), np.zeros(len(keys))
        for bit in range(8):
            bits = U(1 << bit) | (byte >> U(8 - bit))
            mixed, seen = np.full(len(keys), 0.5), np.zeros(len(keys), bool)
            for depth in sorted(self.levels, reverse=True):
                node, one, stop = self.levels[depth]
                if not len(node):
                    continue
                wanted = (keys >> U(8 * (DEPTH - depth + 1))) << U(8) | bits
                at = np.minimum(np.searchsorted(node, wanted), len(node) - 1)
                known = node[at] == wanted
                weight = np.where(seen, stop[at], 1.0)
                mixed = np.where(known, weight * one[at] + (1 - weight) * mixed, mixed)
                seen |= known
            total += np.log10(np.where((byte >> U(7 - bit)) & U(1) == 1, mixed, 1 - mixed))
        return total


class KnownContexts:
    """The log probabilities of all contexts that a chunk's texts have."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.slots[self.keys * SPREAD >> U(64 - SLOT_BITS)] = np.arange(len(keys))

    def log10(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[keys * SPREAD >> U(64 - SLOT_BITS)]
        other = np.flatnonzero(self.keys[at] != keys)  # its slot went to another context
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.values[at]


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed differences."""
    return zlib.compress(np.diff(keys, prepend=U(0)).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(data), np.uint64), dtype=np.uint64)


def unpack_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.int64)


def _as_bytes(words: list[bytes]) -> bytes:
    """A text as the model reads it, after as many line ends as a context is long."""
    return END * DEPTH + b" ".join(words) + END


def _read(texts: list[str | None]) -> Iterator[list[tuple[list[bytes], np.ndarray]]]:
    """Words and contexts of each text, many texts at a time, since numpy is slow on short arrays."""
    held, size = [], 0
    for i, text in enumerate(texts, 1):
        words = split_words(text)
        held.append((words, contexts(np.frombuffer(_as_bytes(words), np.uint8))))
        size += len(held[-1][1])
        if size > TEXT_BYTES_AT_ONCE or i == len(texts):
            yield held
            held, size = [], 0


CHUNKS = "chunk long, part int, keys binary, counts binary, texts binary"
CHUNK_SCHEMA = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("keys", pa.binary()),
                          ("counts", pa.binary()), ("texts", pa.binary())])


def _chunk(number: int, texts: pa.Table) -> pa.RecordBatch:
    """One row with the texts, and one for each group with the contexts they have.

    The counts are those in training texts, so they may be 0.
    """
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for learned in (True, False):
        some = texts.filter(pc.not_equal(texts["held_out"], learned))["text"].to_pylist()
        for held in _read(some):
            new, n = np.unique(np.concatenate([found for _, found in held]), return_counts=True)
            keys, counts = sum_by_key(np.concatenate([keys, new]), np.concatenate([counts, n * learned]))
    part = group_of(keys)
    order = np.argsort(part, kind="stable")
    parts, first = np.unique(part[order], return_index=True)
    packed = pa.BufferOutputStream()
    with pa.ipc.new_stream(packed, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(texts)
    return pa.RecordBatch.from_pydict({
        "chunk": [number] * (len(parts) + 1),
        "part": [None, *parts.tolist()],
        "keys": [None, *map(pack, np.split(keys[order], first[1:]))],
        "counts": [None, *(zlib.compress(n.tobytes(), 1) for n in np.split(counts[order], first[1:]))],
        "texts": [packed.getvalue().to_pybytes(), *[None] * len(parts)]}, CHUNK_SCHEMA)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for begin in range(0, len(batch), ROWS_AT_ONCE):
            held.append(batch.slice(begin, ROWS_AT_ONCE))
            size += pc.sum(pc.binary_length(held[-1]["text"])).as_py() or 0
            if size > CHUNK_BYTES:
                yield _chunk(number, pa.Table.from_batches(held))
                number, held, size = number + 1, [], 0
    if held:
        yield _chunk(number, pa.Table.from_batches(held))


def _merged(batches: Iterator[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray]:
    """The contexts of training texts among packed ones, and their counts."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        for begin in range(0, len(batch), ROWS_AT_ONCE):
            some = batch.iloc[begin:begin + ROWS_AT_ONCE]
            keys, counts = sum_by_key(np.concatenate([keys, *map(unpack, some["keys"])]),
                                      np.concatenate([counts, *map(unpack_counts, some["counts"])]))
    return keys[counts > 0], counts[counts > 0]


def _merge_slice(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The training contexts that some of the chunks have in one group."""
    keys, counts = _merged(batches)
    yield pd.DataFrame({"part": [key[0]], "keys": [pack(keys)], "counts": [zlib.compress(counts.tobytes(), 1)]})


def _merge_group(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All training contexts of one group, and what the short contexts need of them."""
    keys, counts = _merged(batches)
    _, below = weigh(keys, counts, DEPTH, UPPER_DEPTH + 1)
    above, total = sum_by_key(*below)
    short, n = sum_by_key((keys >> U(8 * (DEPTH - UPPER_DEPTH + 1))) << U(8) | keys & U(255), counts)
    yield pd.DataFrame({
        "part": [key[0]], "keys": [pack(keys)], "counts": [zlib.compress(counts.tobytes(), 1)],
        "above": [above.tobytes()], "total": [total.tobytes()], "short": [short.tobytes()], "n": [n.tobytes()]})


SHORT = "part int, shard int, above binary, total binary, short binary, n binary"


def _by_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each group tells about short contexts, dealt by context."""
    for batch in batches:
        for row in batch.itertuples():
            above, short = np.frombuffer(row.above, np.uint64), np.frombuffer(row.short, np.uint64)
            total, n = np.frombuffer(row.total, np.float64), np.frombuffer(row.n, np.int64)
            in_above, in_short = (above >> U(8)) % U(SHARDS), (short >> U(8)) % U(SHARDS)
            yield pd.DataFrame([
                (row.part, shard, above[in_above == shard].tobytes(), total[in_above == shard].tobytes(),
                 short[in_short == shard].tobytes(), n[in_short == shard].tobytes())
                for shard in np.union1d(in_above, in_short).tolist()],
                columns=["part", "shard", "above", "total", "short", "n"])


def _merge_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each shard; sums are taken in the groups' order, so that they come out alike in every run."""
    rows = rows.sort_values("part")
    above, total = sum_by_key(np.frombuffer(b"".join(rows["above"]), np.uint64),
                              np.frombuffer(b"".join(rows["total"]), np.float64))
    short, n = sum_by_key(np.frombuffer(b"".join(rows["short"]), np.uint64), np.frombuffer(b"".join(rows["n"]), np.int64))
    return pd.DataFrame({"part": [-1], "shard": [rows["shard"].iloc[0]], "above": [above.tobytes()],
                         "total": [total.tobytes()], "short": [short.tobytes()], "n": [n.tobytes()]})


def _short_contexts(groups: DataFrame) -> dict[int, Level]:
    """Finished nodes for the contexts of at most UPPER_DEPTH bytes, at most 2**24 of them."""
    shards = (groups.select("part", "above", "total", "short", "n").mapInPandas(_by_shard, SHORT)
              .groupBy("shard").applyInPandas(_merge_shard, SHORT).collect())
    if not shards:
        return {}
    shards.sort(key=lambda row: row.shard)
    above, total, keys, counts = (
        np.frombuffer(b"".join(row[name] for row in shards), kind)
        for name, kind in (("above", np.uint64), ("total", np.float64), ("short", np.uint64), ("n", np.int64)))
    return weigh(*sum_by_key(keys, counts), UPPER_DEPTH, 0, (above, total))[0]


def context_values(chunks: DataFrame) -> DataFrame:
    """For each chunk, the log probability of every context its texts have.

    ``chunks`` has the rows that ``_chunk`` makes. Returns ``chunk``, ``keys``
    and ``log10``, in one row for each group of contexts.
    """
    slices = max(1, -(-chunks.where("part is null").count() // CHUNKS_A_TASK))
    asked = chunks.where("part is not null").select(
        "part", "chunk", "keys", "counts", F.pmod(F.xxhash64("chunk"), F.lit(slices)).alias("slice"))
    learned = asked
    if slices > 1:  # with one slice, this would only repeat the next step
        learned = asked.groupBy("part", "slice").applyInPandas(_merge_slice, "part int, keys binary, counts binary")
    groups = cut_lineage(learned.groupBy("part").applyInPandas(
        _merge_group, "part int, keys binary, counts binary, above binary, total binary, short binary, n binary"))
    short = chunks.sparkSession.sparkContext.broadcast(_short_contexts(groups))

    def answer(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = None
        for batch in batches:
            if tree is None:
                first, batch = batch.iloc[0], batch.iloc[1:]
                if first["chunk"] != TREE:
                    raise RuntimeError("the rows of a group are out of order")
                levels, _ = weigh(unpack(first["keys"]), unpack_counts(first["counts"]), DEPTH, UPPER_DEPTH + 1)
                tree = ContextTree(levels | short.value)
            for begin in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.iloc[begin:begin + ROWS_AT_ONCE]
                keys = [unpack(data) for data in some["keys"]]
                distinct = np.unique(np.concatenate(keys))
                value = tree.log10(distinct).astype(np.float32)
                yield pd.DataFrame({"chunk": some["chunk"].to_numpy(), "keys": some["keys"].to_numpy(),
                                    "log10": [value[np.searchsorted(distinct, k)].tobytes() for k in keys]})

    trees = groups.select("part", F.lit(TREE).cast("long").alias("chunk"), "keys", "counts",
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"))
    return (trees.union(asked.withColumn("counts", F.lit(None).cast("binary")))
            .repartition("part", "slice").sortWithinPartitions("part", "slice", "chunk")
            .groupBy("part", "slice").applyInPandas(answer, "chunk long, keys binary, log10 binary"))


def held_out(id_col: str) -> Column:
    """True for the one text in seven that the model does not learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def _hash_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"words": [hash_words(split_words(t)).view(np.int64) for t in batch["text"]]})


def _scored(texts: list[str | None], model: KnownContexts) -> Iterator[tuple[list[bytes], float, int]]:
    """Words, log10 probability and length in bytes of each text."""
    for held in _read(texts):
        sizes = np.array([len(keys) for _, keys in held])
        values = model.log10(np.concatenate([keys for _, keys in held])).astype(np.float64)
        sums = np.add.reduceat(values, np.cumsum(sizes) - sizes)
        yield from ((words, total, n) for (words, _), total, n in zip(held, sums.tolist(), sizes.tolist(), strict=True))


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by the context-tree model and by word frequencies.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (log10 probability under add-one word frequencies), ``score``
    (log10 probability under the model) and ``bits_per_byte``. A missing text is
    an empty one. Rows that repeat an id are scored one by one. Rows without an
    id are learned from.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       held_out(id_col).alias("held_out"))
    training = rows.where("not held_out").select("text")
    chunks = cut_lineage(rows.mapInArrow(_chunks, CHUNKS))

    counts = cut_lineage(
        training.mapInPandas(_hash_words, "words array<long>").select(F.explode("words").alias("word"))
        .groupBy("word").agg(F.count("*").alias("n")))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    n_texts = training.count()
    train_tokens = totals.n + n_texts
    denominator = float(np.log10(train_tokens + totals.words + (n_texts > 0) + 1))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas().sort_values("word")
    frequent = spark.sparkContext.broadcast(
        (top["word"].to_numpy(np.int64), np.log10(top["n"].to_numpy(np.float64) + 1)))
    end_value = float(np.log10(n_texts + 1))

    def score(texts: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        model = KnownContexts(np.concatenate([unpack(data) for data in values["keys"]]),
                              np.frombuffer(b"".join(values["log10"]), np.float32))
        known, value = frequent.value
        table = pa.ipc.open_stream(texts["texts"].iloc[0]).read_all()
        out = []
        for words, log10, n_bytes in _scored(table["text"].to_pylist(), model):
            hashes = hash_words(words).view(np.int64)
            at = np.searchsorted(known, hashes)
            at[at == len(known)] = 0
            common = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            out.append((len(words) + 1, int(common.sum()) + (n_texts > 0), log10, n_bytes,
                        float(value[at[common]].sum()) + end_value, hashes[~common]))
        frame = pd.DataFrame(out, columns=["n_tokens", "n_known", "score", "n_bytes", "base", "rare"])
        frame.insert(0, "doc_id", pd.array(table["doc_id"].to_pylist(), "Int64"))
        frame.insert(1, "held_out", table["held_out"].to_pylist())
        return frame

    texts = chunks.where("texts is not null").select("chunk", "texts")
    scored = cut_lineage(texts.groupBy("chunk").cogroup(context_values(chunks).groupBy("chunk")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, score double, n_bytes long, "
               "base double, rare array<long>").withColumn("row", F.monotonically_increasing_id()))
    # Words outside the broadcast table are looked up by a join; none of them is frequent.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_base")))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * denominator).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))


def documents_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
