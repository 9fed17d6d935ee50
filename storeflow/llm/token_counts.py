"""Token counts of whole texts without shuffling the words of the corpus.

Two tiers give the length of a piece of text in tokens. The first is a compact
table of the most frequent pieces, encoded once and broadcast. The second is a
cache in each worker that encodes all others when they are first met. Neither
changes the result: they only save encoding the same piece again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from storeflow.llm.chunks import ChunkCache, tokenizer_path

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

# The first tier holds at most this many pieces; a task reports a piece only
# if it makes up at least one in MIN_SHARE of those it saw.
FREQUENT_PIECES = 32_768
MIN_SHARE = 20_000
COUNTED_PIECES = 1_000_000

# The library marks a space by this character and puts one before each text.
MARK = "▁"
PIECES = re.compile(f"[ {MARK}]+[^ {MARK}]*")


def pieces(text: str | None) -> list[str]:
    """Cut a text before each run of spaces; every piece loses the one space
    that the library puts back when it encodes the piece alone."""
    if not text:
        return []
    found = text.split(" ")
    if "" not in found and MARK not in text:
        return found
    return [piece[1:] for piece in PIECES.findall(" " + text)]


@lru_cache(maxsize=2)
def _lengths(path: str) -> tuple[Callable[[str], int], bool]:
    """The library's token count, and whether its vocabulary keeps pieces apart."""
    model = SentencePieceProcessor(model_file=path)
    apart = not any(
        MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size()))
    return (lambda text: len(model.encode(text))), apart


def _piece_length(length: Callable[[str], int]) -> Callable[[str], int]:
    """Tokens of a piece; one that is a single space has lost all its text."""
    return lambda piece: length(piece) if piece else 1


_caches: dict[str, ChunkCache] = {}


def _frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, total = Counter(), 0
    for batch in batches:
        for text in batch["text"]:
            found = pieces(text)
            total += len(found)
            seen.update(found)
            if len(seen) > COUNTED_PIECES:
                seen = Counter({piece: n for piece, n in seen.items() if n > 1})
    kept = [(piece, n) for piece, n in seen.items() if n * MIN_SHARE >= total and len(piece) <= 64]
    yield pd.DataFrame(kept, columns=["piece", "n"])


def frequent_pieces(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent pieces of all texts, at most FREQUENT_PIECES of them.

    Every task reads its texts and reports only the pieces that are frequent
    there, so that the report's size does not depend on the text's.
    """
    found = docs.select(F.col(text_col).alias("text")).mapInPandas(_frequent, "piece string, n long")
    top = found.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece")
    return [row.piece for row in top.limit(FREQUENT_PIECES).collect()]


def token_counts(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text as the model's own library does.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row per input row. A missing text counts
    as empty. Other columns are ignored; ids are passed on as they are.
    """
    spark = docs.sparkSession
    length, apart = _lengths(model_path)
    of_piece = _piece_length(length)
    known = {piece: of_piece(piece) for piece in frequent_pieces(docs, text_col)} if apart else {}
    first_tier = spark.sparkContext.broadcast(known)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, apart = _lengths(model_path)
        lengths = _caches.get(model_path)
        if lengths is None or lengths.known != first_tier.value:
            lengths = _caches[model_path] = ChunkCache(
                _piece_length(length), first_tier.value)
        of_piece = lengths.__getitem__
        for batch in batches:
            if apart:
                n = [sum(map(of_piece, pieces(text))) for text in batch["text"]]
            else:
                n = [length(text or "") for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": np.array(n, np.int64)})

    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInPandas(count, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def documents_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path(MODEL))
