"""Ranked search, clustering and repeated passages against plain versions, on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from storeflow.llm.clustering import cluster_vectors
from storeflow.llm.ranked_search import rank_documents
from storeflow.llm.repeated_lines import remove_repeated_lines
from storeflow.llm.repeated_passages import remove_repeated_passages

rnd = random.Random(11)
WORDS = [chr(97 + i) + chr(97 + j) for i in range(12) for j in range(12)] + ["Été", "x9", "ÉTÉ", "ß"]


def prose(n):
    return " ".join(rnd.choices(WORDS, k=n))


PASSAGE = prose(60)
TEXTS = [f"{prose(rnd.randint(0, 40))} {PASSAGE}, {prose(rnd.randint(0, 40))}" for _ in range(40)]
TEXTS += [prose(rnd.randint(1, 80)) for _ in range(40)]
TEXTS += [TEXTS[3], TEXTS[50], "", " \n", None, "same " * 70, prose(30_000), "one"]
# The other columns have names that also occur in results or on the way to them.
DOCUMENTS = [(i, text, "x", i, 1) for i, text in enumerate(TEXTS)] + [(None, TEXTS[4], None, None, 1)]
SCHEMA = "doc_id long, text string, id string, score long, covered int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCUMENTS, SCHEMA).repartition(4)


def kept_words(rows):
    """Rows (id, text) in order, and the words that no window seen before covers."""
    seen = set()
    for doc_id, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        yield doc_id, len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)


def test_repeated_passages_equal_a_plain_version(docs):
    found = remove_repeated_passages(docs)
    assert found.columns == ["doc_id", "n_words", "n_removed", "text"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(kept_words(row[:2] for row in DOCUMENTS), key=repr)


def test_repeated_passages_of_repeated_rows(spark, docs):
    text, other = TEXTS[0], TEXTS[1]
    rows = [(5, text), (5, text), (5, other), (9, text)]
    left = [(r.doc_id, r.n_removed) for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    whole = len(text.split())
    # The repeated row is one document; of the two that share only their id, one comes first.
    assert Counter(left)[9, whole] == 1 and len(left) == 4
    assert sum(removed > 0 for doc_id, removed in left if doc_id == 5) in (1, 2)
    assert remove_repeated_passages(docs.where("false")).count() == 0


def terms(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def best_documents(items, k):
    counted = [(row[0], Counter(terms(row[1]))) for row in DOCUMENTS]
    n = sum(bool(found) for _, found in counted)
    length = sum(found.total() for _, found in counted)
    holding = Counter(term for _, found in counted for term in found)
    for item_id, text in items:
        scored = []
        for doc_id, found in counted:
            m = 25 + 75 * found.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                        * (1_000_000_000 * found[term] // (1000 * found[term] + 8 * m)) for term in terms(text) if found[term])
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("k", [1, 10, 500])
def test_ranked_documents_equal_a_plain_version(spark, docs, k):
    items = [(i, prose(rnd.randint(1, 30))) for i in range(30)] + [(30, "aa aa AA bb"), (31, "unknown"), (32, "été"), (33, PASSAGE)]
    asked = spark.createDataFrame(items + [(40, None), (41, "?!"), (None, "aa")], "item_id long, text string")
    found = rank_documents(docs, asked, k)
    assert sorted(map(tuple, found.collect())) == sorted(best_documents(items, k))


def test_ranked_documents_of_empty_tables(spark, docs):
    asked = spark.createDataFrame([(1, "aa")], "item_id long, text string")
    assert rank_documents(docs.where("false"), asked).count() == 0
    assert rank_documents(docs, asked.where("false")).count() == 0


def clusters(rows, k, rounds):
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    vectors = np.array([[math.floor(1024 * x) for x in vector] for _, vector in rows])
    centroids = vectors[order[:k]].copy()
    for last in [False] * rounds + [True]:
        squares = ((vectors[:, None] - centroids)**2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        for c in set(nearest.tolist()) if not last else ():
            centroids[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    return sorted(zip([i for i, _ in rows], nearest.tolist(), squares.min(axis=1).tolist(), strict=True)), centroids


@pytest.mark.parametrize("k, rounds", [(5, 10), (1, 3), (400, 2)])
def test_clusters_equal_a_plain_version(spark, k, rounds):
    points = np.random.default_rng(5)
    near = points.normal(size=(6, 4))
    rows = [(i, (near[i % 6] + points.normal(scale=0.4, size=4)).tolist()) for i in range(300)]
    rows += [(1000 + i, [0.5, 0.5, -0.5, 0.0]) for i in range(60)] + [(7, rows[7][1])]  # many equal ones, and a repeated row
    # Missing, short, long, incomplete and non-finite vectors take no part.
    odd = [(2000, None), (2001, [1.0]), (2002, [1.0] * 5), (2003, [1.0, None, 1.0, 1.0]), (2004, [1.0, float("nan"), 0.0, 0.0]),
           (2005, [float("inf"), 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(3)
    found, centres = cluster_vectors(table, k, rounds, dimensions=4)
    want, centroids = clusters(rows, k, rounds)
    assert sorted(map(tuple, found.collect())) == want
    for row in centres.collect():
        assert row.centroid == centroids[row.cluster].tolist()
        assert row.inertia == sum(distance for _, cluster, distance in want if cluster == row.cluster)


def test_clusters_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert [frame.count() for frame in cluster_vectors(table)] == [0, 0]


def test_repeated_lines_keep_columns_of_any_name(docs):
    found = remove_repeated_lines(docs.withColumnRenamed("id", "row_id"))
    assert found.columns == ["doc_id", "text", "row_id", "score", "covered", "n_removed_lines"]
    assert found.where("covered = 1").count() == len(DOCUMENTS)
