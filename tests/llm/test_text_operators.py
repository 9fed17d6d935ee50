"""Text operators on small made-up texts, against plain versions of what they do."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from storeflow.llm import (
    byte_pairs,
    contamination,
    language_model,
    near_duplicates,
    neighbours,
    personal_data,
    repeated_lines,
    token_counts,
    token_files,
    toxicity,
)
from storeflow.llm.chunks import tokenizer_path

SCHEMA = "doc_id long, text string, n_tokens string"  # the last name also occurs in results


def prose(seed, n, words="abcdefghijklmnopqrstuvwxyz"):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(words, k=rnd.randint(2, 7))) for _ in range(n))


LONG = prose(1, 200)
TEXTS = [
    (1, LONG, "x"), (2, LONG, None), (3, LONG.replace(LONG.split()[100], "changed", 1), None),
    (4, None, None), (5, "", None), (6, " \n\t ", None), (7, "Only three words", None),
    (8, "only THREE\nwords", None), (9, prose(2, 30_000), None), (10, "é漢字 😀  ▁<|endoftext|> <s>\r\n", None),
    (11, "a" * 3000 + " " * 50, None), (2, LONG, None), (None, prose(3, 40), None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_token_counts_equal_the_library(docs, empty):
    from sentencepiece import SentencePieceProcessor
    path = tokenizer_path(token_counts.MODEL)
    model = SentencePieceProcessor(model_file=path)
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(docs, path).collect())
    want = Counter()
    for i, text, _ in TEXTS:
        n = len(model.encode(text or ""))
        want[i, len((text or "").encode()), n, n > 4096] += 1
    assert got == want
    assert token_counts.token_counts(empty, path).count() == 0


def test_byte_pairs_equal_the_library(docs, empty):
    path = tokenizer_path(byte_pairs.VOCABULARY)
    library = Tokenizer.from_file(path)
    for row in byte_pairs.encode_texts(docs, path).collect():
        text = next(t or "" for i, t, _ in TEXTS if i == row.id)
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert byte_pairs.encoding_digests(empty, path).count() == 0


def test_both_ways_of_merging_agree():
    pairs = byte_pairs.load(tokenizer_path(byte_pairs.VOCABULARY))
    rnd = random.Random(5)
    for _ in range(300):
        parts = [pairs.byte_ids[b] for b in "".join(rnd.choices("aein st", k=rnd.randint(1, 60))).encode()]
        assert pairs.scan(parts.copy()) == pairs.merge_by_heap(parts.copy())


def test_token_files_give_every_id_back(spark, docs, empty, tmp_path):
    path = tokenizer_path(token_files.VOCABULARY)
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{tmp_path}/some", path)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_path}/some").collect(), key=lambda r: r.start)
    order = sorted(TEXTS, key=lambda t: (t[0] is not None, t[0] or 0))
    start = 0
    for row, (i, text, _) in zip(rows, order, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (i, start, len(ids), ids)
        start += len(ids)
    token_files.write_token_files(empty, f"{tmp_path}/none", path)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_library_encoder_merges_each_new_word_once_and_many_in_a_call():
    path = tokenizer_path(token_files.VOCABULARY)
    library = Tokenizer.from_file(path)
    encode = token_files.LibraryEncoder(path)
    merge, calls = encode.merge, []
    encode.merge = lambda letters: calls.append(letters) or merge(letters)
    rnd = random.Random(6)
    # Made-up texts: letters of several scripts, marks, runs of white space and a special string.
    pieces = [" ", "  ", "\n", "\t", "\u3000", "\xa0", "a", "the", "\u00e9", "e\u0301", "\u00ff", "\u4e2d\u6587",
              "12", "\u00b2", "'s", "'", ",", "!?", "\0", "<|endoftext|>"]
    texts = ["", None, " ", *("".join(rnd.choices(pieces, k=12)) for _ in range(3000))]
    for text, ids in zip(texts, encode(texts), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert 0 < len(calls) <= len(encode.known) // token_files.WORDS_A_CALL + 1
    calls.clear()
    encode(texts)
    assert not calls


def test_blocks_decode_in_parts_and_notice_damage():
    rnd = np.random.default_rng(1)
    ids = (rnd.pareto(1.0, 700_000) * 5).astype(np.int64) % 70_000
    table = token_files.Frequencies(np.bincount(ids))
    block = token_files.encode_block(ids, table)
    assert (token_files.decode_block(block, table) == ids).all()
    size = token_files.LANES * token_files.CHECKPOINT_STEPS
    assert (token_files.decode_part(block, 1, table) == ids[size:2 * size]).all()
    damaged = bytearray(block)
    damaged[-1000] ^= 1
    with pytest.raises(ValueError):
        token_files.decode_block(bytes(damaged), table)


def shingle_sets(texts):
    out = {}
    for i, text in texts:
        words = (text or "").lower().split()
        size = min(5, len(words))
        out[i] = {tuple(words[j:j + size]) for j in range(len(words) - size + 1)} if words else set()
    return out


def test_near_duplicates_equal_all_pairs(spark):
    rnd = random.Random(8)
    texts = []
    for family in range(12):
        base = prose(family, 120).split()
        for _ in range(12):
            words = base.copy()
            for _ in range(rnd.choice([0, 1, 2, 3, 5])):
                words[rnd.randrange(len(words))] = prose(rnd.random(), 1)
            texts.append((len(texts) * 3, " ".join(words[:rnd.choice([120, 120, 100])])))
    texts += [(1000, None), (1001, ""), (1002, "three short words"), (1003, "Three  SHORT words")]
    sets = shingle_sets(texts)
    part = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(part)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
        if part == before:
            break
    got = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), part[i], part[i] == i) for i in sets}


def test_near_duplicates_that_never_share_a_band_alone(spark):
    """Two alike passages, inside many texts with smaller ids that are unlike them."""
    passage = prose(1, 108).split()
    texts = [(i, " ".join(passage + prose(500 + i, 38).split())) for i in range(300)]
    texts += [(1000, " ".join(passage)), (1001, " ".join(passage[:95]))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: min(i, 1000) for i, _ in texts}


def test_near_duplicates_of_odd_rows(docs, empty):
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(TEXTS)
    assert {r.doc_id for r in got if r.component_id == 1} == {1, 2, 3}
    assert {r.doc_id for r in got if not r.kept} == {2, 3, 8}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeated_lines_keep_their_first_occurrence(spark, docs, empty):
    passage = "One line here.\nA second line.\nAnd a third one.\n"
    rows = [(1, "Start.\n" + passage + "End one."), (2, "Other.\n" + passage + "End two."),
            (3, "It says: so. One line here. A second line. And a third one. Then more."),
            (4, "One line here.\nA second line."), (5, None), (6, ""), (7, "\n\n\n\n\n\n"), (None, "Alone.")]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in repeated_lines.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = {i: (text, 0) for i, text in rows}
    want[None] = ("Alone.", 0)
    want[2] = ("Other.\nEnd two.", 3)
    want[3] = ("It says: so. Then more.", 3)
    assert got == want
    assert repeated_lines.remove_repeated_lines(docs).columns == ["doc_id", "text", "n_tokens", "n_removed_lines"]
    assert repeated_lines.remove_repeated_lines(empty).count() == 0


def test_leaks_are_found_where_they_were_put(spark, docs, empty):
    items = [(i, prose(100 + i, 15 + 9 * i)) for i in range(12)] + [(50, None), (51, "too short"), (52, LONG)]
    rows, want = [], {(1, 52), (2, 52), (3, 52)}
    for i, text in items[:12]:
        edited = text.split()
        edited[-1] = "other"
        rows.append((100 + i, f"{prose(i, 77)} {text.upper()} {prose(i + 50, 60)}", None))
        rows.append((200 + i, f"{prose(i, 33)} {' '.join(edited)}", None))
        want |= {(100 + i, i), (200 + i, i)}
    rows.append((300, prose(999, 5000), None))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_leaks(docs.union(spark.createDataFrame(rows, SCHEMA)), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert all(r.similarity >= 0.75 for r in found)
    assert contamination.find_leaks(empty, benchmark).count() == 0
    assert contamination.find_leaks(docs, benchmark.where("false")).count() == 0


def test_leaks_with_one_edited_stretch_are_found(spark):
    """Every item is changed in one stretch, as far as a similarity of 0.75 allows."""
    items, rows = [], []
    for i in range(60):
        words = prose(3000 + i, 40 + 4 * i).split()
        weights = contamination.weighted(contamination.hash_words([w.encode() for w in words]))
        at, kept = random.Random(i).randrange(len(words) * 3 // 4), words
        for k in range(1, len(words) // 4):
            edited = [*words[:at], *prose(5000 + i, k).split(), *words[at + k:]]
            hashes = contamination.hash_words([w.encode() for w in edited])
            if contamination.similarity(contamination.weighted(hashes), weights) >= 0.75:
                kept = edited
        items.append((i, " ".join(words)))
        rows.append((i, f"{prose(i, 50)} {' '.join(kept)} {prose(i + 500, 50)}"))
    found = contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(60)]


def test_scores_come_near_the_source_and_word_frequencies_add_up(spark, docs, empty):
    rnd = random.Random(4)
    parts = ["tion", "the", "re", "ing", "con", "al", "ver", "st"]
    texts = [(i, " ".join("".join(rnd.choices(parts, k=rnd.randint(3, 6))) for _ in range(200))) for i in range(150)]
    rows = language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    seen = Counter()
    for i, text in texts:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            seen.update([*text.split(), None])
    total = sum(seen.values())
    for row in rows:
        tokens = [*dict(texts)[row.doc_id].split(), None]
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(seen[t] > 0 for t in tokens))
        assert row.train_tokens == total
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
    # Parts carry three bits each; what they cost a byte is the least any model can reach.
    new = [dict(texts)[r.doc_id] for r in rows if r.held_out]
    least = sum(math.log2(8) * 4.5 * len(t.split()) for t in new) / sum(map(len, new))
    assert np.mean([r.bits_per_byte for r in rows if r.held_out]) < 1.25 * least
    assert len(language_model.score_texts(docs).collect()) == len(TEXTS)
    assert language_model.score_texts(empty).count() == 0


def test_the_tree_gives_every_context_one_distribution():
    data = np.frombuffer((prose(6, 3000) + "\n").encode(), np.uint8)
    keys, counts = np.unique(language_model.contexts(data), return_counts=True)
    tree = language_model.ContextTree(language_model.weigh(keys, counts, language_model.DEPTH, 0)[0])
    for context in (*keys[::4000], np.uint64(0)):
        every = (context & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert (10 ** tree.log10(every)).sum() == pytest.approx(1)


@pytest.mark.parametrize("chunks_a_task", [2, 512])
def test_scores_use_every_context_of_the_corpus(spark, monkeypatch, chunks_a_task):
    """As many distinct contexts as random words have; each one must count, however many tasks share a group."""
    monkeypatch.setattr(language_model, "CHUNKS_A_TASK", chunks_a_task)
    texts = [(i, prose(1000 + i, 1200)) for i in range(160)]
    learned = [f"\n\n\n\n\n{t}\n".encode() for i, t in texts if zlib.crc32(str(i).encode()) % 7 != 2]
    found = [language_model.contexts(np.frombuffer(t, np.uint8)) for t in learned]
    levels, _ = language_model.weigh(*np.unique(np.concatenate(found), return_counts=True), language_model.DEPTH, 0)
    assert sum(len(node) for node, _, _ in levels.values()) > 1_000_000
    tree = language_model.ContextTree(levels)
    rows = language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string").repartition(5)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        data = np.frombuffer(f"\n\n\n\n\n{dict(texts)[row.doc_id]}\n".encode(), np.uint8)
        assert row.score == pytest.approx(tree.log10(language_model.contexts(data)).sum(), rel=1e-6)


def test_nearest_vectors_equal_a_full_search(spark):
    rnd = np.random.default_rng(2)
    vectors = (rnd.standard_normal((1500, 16)) * rnd.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    vectors[700:740] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] + [1.0] * 15), (2060, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    found, exact = 0, vectors.astype(float)
    for query in range(0, 1500, 20):
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        score = exact @ exact[query]
        want = [i for i in sorted(range(1500), key=lambda i: (-round(score[i], 9), i)) if i != query][:20]
        assert [r.rank for r in own] == list(range(1, 21))
        assert all(r.score == pytest.approx(score[r.vec_id]) for r in own)
        found += len({r.vec_id for r in own} & set(want))
    assert found >= 0.95 * 75 * 20
    assert all(r.query_id < 2000 and r.vec_id < 2000 for r in got)
    assert neighbours.nearest_vectors(table.where("false"), table).count() == 0


def test_personal_data_keeps_patterns_and_adds_to_them(spark, docs, empty):
    # All addresses and numbers are made up for the test.
    text = "é ana@mail.example.com, 10.0.0.7 or 300.1.1.1; card 4000 0012 3456 7899; +55 11 5550-1043."
    other = "please ring (020) 555 0111 today"
    table = spark.createDataFrame([(1, text), (2, other)], "doc_id long, text string")
    row, added = personal_data.find_personal_data(table).orderBy("doc_id").collect()
    spans = [(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in row.spans.split(","))]
    assert ("email", "ana@mail.example.com") in spans and ("ip", "10.0.0.7") in spans
    assert ("phone", "+55 11 5550-1043") in spans
    assert (added.spans, added.n_phone, added.n_added) == ("phone:12:26", 0, 1)
    assert (row.n_email, row.n_ip, row.n_phone) == (1, 1, 1)
    assert personal_data.find_personal_data(docs).count() == len(TEXTS)
    assert personal_data.find_personal_data(empty).count() == 0


def test_toxicity_on_rows_not_seen_in_training(spark, docs, empty):
    rnd = random.Random(9)
    rows, labels = [], []
    for i in range(900):
        toxic = i % 5 == 0
        words = prose(i % 60, 60).split()
        if toxic:
            words[rnd.randrange(60)] = rnd.choice(["vileword", "awfulword"])
        rows.append((i, " ".join(words)))
        labels.append((i, 1, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").where("doc_id < 600")
    got = {r.doc_id: r.rejected for r in toxicity.classify(table, known).collect()}
    assert sum(got[i] == (i % 5 == 0) for i in range(600, 900)) >= 290
    assert toxicity.classify(docs, known).count() == len(TEXTS)
    assert toxicity.classify(empty, known).count() == 0
