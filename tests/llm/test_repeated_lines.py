"""Repeated lines against a plain version that walks through the texts in order."""

import random

from storeflow.llm.repeated_lines import remove_repeated_lines


def plain(rows):
    """Text and number of removed lines per document id; ids are in ascending order."""
    seen, out = set(), {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        full = [at for at, line in enumerate(lines) if line.strip()]
        covered = set()
        for run in zip(full, full[1:], full[2:]):
            window = tuple(lines[at].strip() for at in run)
            if window in seen:
                covered |= set(range(run[0], run[2] + 1))
            seen.add(window)
        ended = [line + "\n" for line in lines[:-1]] + lines[-1:]
        out[doc_id] = (None if text is None else "".join(line for at, line in enumerate(ended) if at not in covered), len(covered))
    return out


def test_equals_a_plain_version(spark):
    rnd = random.Random(3)
    # Few different lines, so that windows repeat within and across texts.
    texts = ["\n".join(rnd.choices(["a b", "c", " d", "", "e e", "f"], k=rnd.randint(0, 9))) for _ in range(300)]
    texts += [None, "", "\n\n\n", "x\n" * 2000, "\n".join(map(str, range(5000))), "\n".join(map(str, range(2500, 9000)))]
    # One window lies in a third of all texts.
    texts += [f"{i}\nhot\nvery hot\nhottest\n{i} more" for i in range(150)]
    rows = list(enumerate(texts))
    # The last two columns have names that could clash with the operator's own.
    docs = spark.createDataFrame([(i, text, i, "x") for i, text in rows], "doc_id long, text string, key long, place string")
    found = remove_repeated_lines(docs.repartition(7))
    assert found.columns == ["doc_id", "text", "key", "place", "n_removed_lines"]
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in found.collect()} == plain(rows)


def test_repeated_rows_count_as_one_document(spark):
    text = "one\ntwo\nthree\nfour"
    rows = [(7, text), (7, text), (None, text + "!"), (7, "other " + text), (9, "0\n" + text)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {(r.doc_id, r.n_removed_lines) for r in found if r.text != "other " + text}
    assert len(found) == 5 and (9, 4) in got
