"""Byte-pair encoding and decoding with a contiguous array of ranks.

A word starts as one part per byte. Beside the parts' boundaries an array holds
the rank of the merge that each part and its neighbour allow. The smallest rank
is found by scanning the array, its boundary is deleted, and the ranks of the
two neighbours are looked up again. Scanning is fastest for the short words
that text is made of; a long run without white space goes through a heap, which
makes the same merges in the same order.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm.chunks import ChunkCache, TextEncoder, tokenizer_path

VOCABULARY = "byte_bpe_50k.json"
SCANNED_PARTS = 64

# How the vocabulary's makers cut a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

NO_MERGE = (1 << 62, 0)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encoder and decoder for one vocabulary file.

    ``encode`` gives the ids of a whole text; special strings in it become
    their ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        byte_of = byte_characters()
        self.byte_ids = [0] * 256
        for character, byte in byte_of.items():
            self.byte_ids[byte] = vocabulary[character]
        self.merges = {}
        for rank, (left, right) in enumerate(content["model"]["merges"]):
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        cut = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.special_cut = regex.compile(f"({cut})") if cut else None
        self.words = ChunkCache(self._encode_word)
        self.encode = TextEncoder(self._encode_chunk)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special ones included."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()):
            return self._encode_word(chunk)
        if self.special_cut and self.special_cut.search(chunk):
            return b"".join(
                self.special[part].to_bytes(4, "little") if part in self.special
                else b"".join(map(self.words.__getitem__, WORDS.findall(part)))
                for part in self.special_cut.split(chunk))
        return b"".join(map(self.words.__getitem__, WORDS.findall(chunk)))

    def _encode_word(self, word: str) -> bytes:
        parts = [self.byte_ids[b] for b in word.encode("utf-8", "replace")]
        parts = self.scan(parts) if len(parts) <= SCANNED_PARTS else self.merge_by_heap(parts)
        return np.array(parts, "<u4").tobytes()

    def scan(self, parts: list[int]) -> list[int]:
        """Merge by scanning the array of ranks for its minimum."""
        merge = self.merges.get
        ranks = [merge(pair, NO_MERGE) for pair in zip(parts, parts[1:], strict=False)]
        while ranks:
            best = min(ranks)
            if best is NO_MERGE:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [best[1]]
            del ranks[at]
            if at:
                ranks[at - 1] = merge((parts[at - 1], parts[at]), NO_MERGE)
            if at < len(ranks):
                ranks[at] = merge((parts[at], parts[at + 1]), NO_MERGE)
        return parts

    def merge_by_heap(self, parts: list[int]) -> list[int]:
        """The same merges for a long word, in time that hardly exceeds its length."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                found = self.merges.get((parts[at], parts[after[at]]))
                if found:
                    heapq.heappush(heap, (found[0], at, parts[at], parts[after[at]], found[1]))

        for at in range(len(parts)):
            offer(at)
        while heap:
            _, at, left, right, merged = heapq.heappop(heap)
            end = after[at]
            if parts[at] != left or end < 0 or parts[end] != right:
                continue
            parts[at], parts[end] = merged, -1
            after[at] = after[end]
            if after[at] >= 0:
                before[after[at]] = at
            offer(at)
            offer(before[at])
        return [part for part in parts if part >= 0]


@lru_cache(maxsize=2)
def load(path: str) -> BytePairs:
    return BytePairs(path)


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every whole text, and decode it again from its ids.

    Returns ``id``, ``ids`` (array of token ids) and ``decoded``, one row per
    input row. A missing text is encoded as an empty one.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = load(vocabulary_path)
        for batch in batches:
            ids = [pairs.encode(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "ids": [i.astype(np.int32) for i in ids],
                                "decoded": [pairs.decode(i) for i in ids]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Token count and digests of ids and decoded text for each document.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of little-endian 32-bit
    ids) and ``decoded_sha256`` (of the decoded text in UTF-8). Digests are
    taken where the ids are made, so that ids need not travel.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = load(vocabulary_path)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = pairs.encode(text)
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(pairs.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def documents_encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encoding round trip of the whole ``documents`` table."""
    return encoding_digests(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path(VOCABULARY))
