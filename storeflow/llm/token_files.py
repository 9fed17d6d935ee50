"""Token ids in compressed block files, coded by a range asymmetric numeral system.

All blocks share one table of token frequencies, counted over the whole corpus.
A block holds the ids of consecutive documents, dealt in turn to many lanes
that are coded side by side, so that numpy codes one id of every lane at once.
Blocks are independent. Within a block, checkpoints keep the state of all lanes
at regular steps, so that its parts can be decoded in parallel, and a checksum
of the ids guards against damage.

A store is a folder with two Parquet tables: ``blocks`` (one row per block, in
any order; ``start`` is the number of ids before it) and ``frequencies``.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeflow.llm.byte_pairs import WORDS, byte_characters
from storeflow.llm.chunks import CHUNKS, SPACES, tokenizer_path
from storeflow.workspace import run_folder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2

SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)
SLOT_MASK = np.uint64((1 << SCALE_BITS) - 1)
LIMIT_SHIFT = np.uint64(63 - SCALE_BITS)

BLOCK_TOKENS = 1 << 19
LANES = 1024
CHECKPOINT_STEPS = 256

# Texts that cannot simply be cut at every space.
SPACES_IN_A_ROW = f"^ | $|[{SPACES.encode().decode('unicode_escape')}] "
# Marks that make one word when they follow letters.
MARKS = ",.;:!?"
# Characters of all remembered words, with so many more for each of them.
REMEMBERED, ENTRY_COST = 20_000_000, 8
WORDS_A_CALL = 32
CHARACTERS_A_CALL = 12_000_000


class Frequencies:
    """Counts scaled to a power of two, and where each id's range starts."""

    def __init__(self, counts: np.ndarray):
        total = max(int(counts.sum()), 1)
        scaled = np.where(counts > 0, np.maximum(counts * (1 << SCALE_BITS) // total, 1), 0)
        excess = int(scaled.sum()) - (1 << SCALE_BITS)
        while excess and scaled.any():
            top = int(scaled.argmax())
            change = min(excess, int(scaled[top]) // 2) if excess > 0 else excess
            scaled[top] -= change
            excess -= change
        self.width = scaled.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(scaled)[:-1]]).astype(np.uint64)
        self.id_of_slot = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)


def encode_block(ids: np.ndarray, table: Frequencies) -> bytes:
    """Code a non-empty array of ids."""
    lanes = min(LANES, len(ids))
    steps = -(-len(ids) // lanes)
    padded = np.full(steps * lanes, ids[0], np.uint32)
    padded[:len(ids)] = ids
    width = table.width[padded].reshape(steps, lanes)
    start = table.start[padded].reshape(steps, lanes)
    limit = width << LIMIT_SHIFT
    state = np.full(lanes, LOWEST)
    words, n_words, checkpoints = [], 0, []
    for step in range(steps - 1, -1, -1):
        full = state >= limit[step]
        out = state[full].astype(np.uint32)
        words.append(out)
        n_words += len(out)
        state = np.where(full, state >> WORD_BITS, state)
        quotient = state // width[step]
        state = (quotient << SCALE) + (state - quotient * width[step]) + start[step]
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((n_words, state))
    checkpoints.reverse()
    positions = np.array([n_words - left for left, _ in checkpoints], np.uint32)
    header = np.array([len(ids), lanes, len(checkpoints), zlib.crc32(ids.astype("<u4"))], "<u4")
    return b"".join([header.tobytes(), positions.tobytes(), *(s.tobytes() for _, s in checkpoints),
                     *(w.tobytes() for w in reversed(words))])


def decode_part(block: bytes, part: int, table: Frequencies) -> np.ndarray:
    """The ids between one checkpoint and the next."""
    n, lanes, parts, _ = np.frombuffer(block, "<u4", 4).tolist()
    at = np.frombuffer(block, "<u4", parts, 16)[part]
    state = np.frombuffer(block, "<u8", lanes, 16 + 4 * parts + 8 * lanes * part)
    words = np.frombuffer(block, "<u4", offset=16 + (4 + 8 * lanes) * parts).astype(np.uint64)
    first = part * CHECKPOINT_STEPS
    out = np.empty((min(CHECKPOINT_STEPS, -(-n // lanes) - first), lanes), np.uint32)
    for row in out:
        slot = state & SLOT_MASK
        row[:] = table.id_of_slot[slot]
        state = table.width[row] * (state >> SCALE) + slot - table.start[row]
        low = np.flatnonzero(state < LOWEST)
        state[low] = (state[low] << WORD_BITS) | words[at:at + len(low)]
        at += len(low)
    return out.ravel()[:n - first * lanes]


def decode_block(block: bytes, table: Frequencies) -> np.ndarray:
    """All ids of a block; raises ValueError if they fail the checksum."""
    _, _, parts, checksum = np.frombuffer(block, "<u4", 4).tolist()
    ids = np.concatenate([decode_part(block, part, table) for part in range(parts)])
    if zlib.crc32(ids.astype("<u4", copy=False)) != checksum:
        raise ValueError("a block of token ids is damaged")
    return ids


class LibraryEncoder:
    """Encodes many texts at once with the library's model for a byte-level vocabulary.

    The texts are cut into chunks where a space starts. Each distinct chunk is cut
    into words once, and the model merges all words it has not met before in a few
    calls, with a byte between them that no UTF-8 text holds and no token spans.
    Only chunks that hold a special string take the library's whole way.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.shown = {byte: character for character, byte in byte_characters().items()}
        self.between = self.shown[0xFF]
        self.between_id = self.tokenizer.token_to_id(self.between)
        if any(self.between in token for token in self.tokenizer.get_vocab(False) if token != self.between):
            raise ValueError(f"{path} has a token that is no part of any UTF-8 text")
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}
        self.room = REMEMBERED

    def __call__(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; a missing one has none."""
        texts = pa.array(texts, pa.large_string(), from_pandas=True).fill_null("")
        spaced = pc.match_substring_regex(texts, SPACES_IN_A_ROW)
        plain = pc.split_pattern(texts.filter(pc.invert(spaced)), " ")
        others = [CHUNKS.findall(text) for text in texts.filter(spaced).to_pylist()]

        # Numbers of the chunks of all plain texts, then of the others.
        pieces = plain.flatten().dictionary_encode()
        chunks = [" " + piece for piece in pieces.dictionary.to_numpy(zero_copy_only=False)]
        numbers = pieces.indices.to_numpy().copy()
        ends = np.cumsum(pc.list_value_length(plain).to_numpy(), dtype=np.int64)
        # No space stands before the first chunk of a text.
        numbers[ends - pc.list_value_length(plain).to_numpy()] = len(chunks) + np.arange(len(ends))
        chunks += pc.list_element(plain, 0).to_pylist()
        more = pa.array(chain.from_iterable(others), pa.large_string()).dictionary_encode()
        numbers = np.concatenate([numbers, len(chunks) + more.indices.to_numpy()])
        chunks += more.dictionary.to_numpy(zero_copy_only=False).tolist()
        ends = np.concatenate([ends, len(pieces) + np.cumsum([len(o) for o in others], dtype=np.int64)])

        found = self._encode_chunks(chunks)
        sizes = np.fromiter(map(len, found), np.int32, len(found)) // 4
        n = sizes[numbers]
        after = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
        # Where each id stands among those of the distinct chunks.
        places = np.repeat((np.cumsum(sizes, dtype=np.int32) - sizes)[numbers] - after[:-1], n)
        places += np.arange(len(places), dtype=np.int32)
        cut = np.split(np.frombuffer(b"".join(found), "<u4")[places], after[ends])
        order = np.argsort(spaced.to_numpy(zero_copy_only=False), kind="stable")
        return [cut[at] for at in np.argsort(order)]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        if self.room < 0:
            self.known, self.room = {}, REMEMBERED
        known, joined = self.known, {}
        words, cut = set(), {}
        for chunk in chunks:
            if chunk in known:
                continue
            letters = chunk.rstrip(MARKS)
            one_word = letters[1:].isalpha() and (letters[0] == " " or letters[0].isalpha())
            if one_word and letters == chunk:
                words.add(chunk)
            elif self.special.search(chunk):
                joined[chunk] = np.array(
                    self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                cut[chunk] = found = (
                    (letters, chunk[len(letters):]) if one_word else WORDS.findall(chunk))
                words.update(found)
        new = [word for word in words if word not in known]
        for at in range(0, len(new), WORDS_A_CALL):
            self._merge_words(new[at:at + WORDS_A_CALL])
        for chunk, found in cut.items():
            joined[chunk] = b"".join([known[word] for word in found])
        self.room -= sum(map(len, new)) + ENTRY_COST * len(new)
        return [joined[chunk] if chunk in joined else known[chunk] for chunk in chunks]

    def _merge_words(self, words: list[str]) -> None:
        letters = b"\xff".join([word.encode("utf-8", "replace") for word in words])
        tokens = self.merge(letters.decode("latin-1").translate(self.shown))
        ids = np.fromiter(map(attrgetter("id"), tokens), "<u4", len(tokens))
        ends = (np.flatnonzero(ids == self.between_id) * 4).tolist()
        ids = ids.tobytes()
        self.known.update(zip(words, [ids[start:end] for start, end in zip(
            [0, *[end + 4 for end in ends]], [*ends, len(ids)], strict=True)], strict=True))


@lru_cache(maxsize=2)
def _library(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


def _tokenize(docs: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    """Ids of every document in ascending id order, with the number of ids before
    each one in its partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end, before = _library(vocabulary_path), np.array([end_id], "<u4"), 0
        for batch in batches:
            call = np.cumsum([len(text or "") for text in batch["text"]]) // CHARACTERS_A_CALL
            ids = [np.concatenate([found, end]) for _, texts in batch["text"].groupby(call)
                   for found in encode(texts)]
            n = np.array([len(i) for i in ids], np.int64)
            yield pd.DataFrame({
                "part": batch["part"], "doc_id": batch["doc_id"], "n_tokens": n,
                "before": before + np.cumsum(n) - n, "ids": [_pack(i) for i in ids]})
            before += int(n.sum())

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInPandas(
        run, "part int, doc_id long, n_tokens long, before long, ids binary")


def _pack(ids: np.ndarray) -> bytes:
    """The low halves of all ids, then the high halves unless they are zero."""
    low, high = ids.astype("<u2").tobytes(), (ids >> np.uint32(16)).astype("<u2")
    return low + high.tobytes() if high.any() else low


def _unpack(packed: bytes, n: int) -> np.ndarray:
    halves = np.frombuffer(packed, "<u2").astype(np.uint32)
    return halves if len(halves) == n else halves[:n] | halves[n:] << np.uint32(16)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        if len(batch):
            ids = np.concatenate([_unpack(p, n) for p, n in zip(batch["ids"], batch["n_tokens"], strict=True)])
            more = np.bincount(ids, minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"id": used, "n": counts[used]})


def _frequencies(rows: DataFrame) -> Frequencies:
    """Shared table; it has one row per id of the vocabulary at most."""
    found = rows.toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"]] = found["n"]
    return Frequencies(counts)


def write_token_files(docs: DataFrame, path: str, vocabulary_path: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids to a new store at ``path``.

    Ids follow each other in ascending document id, each document closed by
    ``end_id``. A missing text is empty; rows without an id come first; rows
    that repeat an id are all kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    plain = run_folder(spark, "token-ids")
    _tokenize(docs, vocabulary_path, end_id).write.option("compression", "zstd").parquet(plain)
    ids = spark.read.parquet(plain)
    counts = ids.select("ids", "n_tokens").mapInPandas(_count, "id long, n long")
    counts.groupBy("id").agg(F.sum("n").alias("n")).coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_frequencies(spark.read.parquet(f"{path}/frequencies")))

    totals = ids.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").toPandas()
    first = dict(zip(totals["part"], totals["n"].cumsum() - totals["n"], strict=True))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start = batch["part"].map(first).to_numpy(np.int64) + batch["before"].to_numpy()
            n = batch["n_tokens"].to_numpy()
            begin = 0
            while begin < len(n):
                # As many documents as follow each other and fit in a block, at least one.
                end = begin + 1
                while end < len(n) and start[end] == start[end - 1] + n[end - 1] \
                        and start[end] + n[end] - start[begin] <= BLOCK_TOKENS:
                    end += 1
                ids = np.concatenate([
                    _unpack(p, k) for p, k in zip(batch["ids"].iloc[begin:end], n[begin:end], strict=True)])
                yield pd.DataFrame({
                    "start": [start[begin]], "lengths": [n[begin:end]],
                    "doc_ids": [batch["doc_id"].iloc[begin:end].astype(object).where(lambda x: x.notna(), None).tolist()],
                    "block": [encode_block(ids, table.value)]})
                begin = end

    blocks = ids.mapInPandas(run, "start long, lengths array<long>, doc_ids array<long>, block binary")
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, digests: bool = False) -> DataFrame:
    """Read a store back: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document.

    With ``digests``, the unsigned CRC-32 of the little-endian 32-bit ids
    (``ids_crc32``) stands in place of the ids.
    """
    table = spark.sparkContext.broadcast(_frequencies(spark.read.parquet(f"{path}/frequencies")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, lengths, doc_ids, block in batch.itertuples(index=False):
                ends = np.cumsum(lengths)
                ids = np.split(decode_block(block, table.value).astype("<u4", copy=False), ends[:-1])
                out = pd.DataFrame({"doc_id": pd.array(doc_ids, "Int64"),
                                    "start": start + ends - lengths, "n_tokens": lengths})
                out["ids"] = [zlib.crc32(i) for i in ids] if digests else [i.astype(np.int32) for i in ids]
                yield out

    kind = "long" if digests else "array<int>"
    rows = spark.read.parquet(f"{path}/blocks").select("start", "lengths", "doc_ids", "block").mapInPandas(
        run, f"doc_id long, start long, n_tokens long, ids {kind}")
    return rows.withColumnRenamed("ids", "ids_crc32") if digests else rows


def documents_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and read them back."""
    path = run_folder(spark, "token-files")
    write_token_files(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_path(VOCABULARY))
    return read_token_files(spark, path, digests=True)
