"""Patterns against plain expressions, and the random field against trying all labellings."""

import itertools
import random
import re

import numpy as np

from storeflow.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_patterns_equal_plain_expressions():
    # Random strings, made up for the test, from the characters that the patterns care about.
    rnd = random.Random(8)
    texts = ["".join(rnd.choices("0123456789012345.@+- ()aZ_%é\n", k=rnd.randint(0, 120))) for _ in range(4000)]
    texts += ["card " + "".join(rnd.choices("0123456789", k=16)) + " end" for _ in range(300)]
    found = 0
    for text in texts:
        want = [(*m.span(), kind) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if fits(kind, m.group())]
        got = personal_data.pattern_spans(text)
        assert sorted(got) == sorted(want), text
        found += len(got)
    assert found > 300


def test_labels_score_best_of_all():
    field = personal_data.trained()
    n = len(personal_data.LABELS)
    # Short texts, decoded together with a longer one; the numbers are made up.
    texts = [line.split() for line in ["ring 555 0111 now", "10 0 0 7", "word", "a@b (at) c.d 5", "1 " * 40]]
    labels = field.label(texts)
    for words, own in zip(texts[:4], labels, strict=False):
        score = field.emit[personal_data.slots(words)].sum(axis=1)

        def total(path, score=score):
            moves = sum(field.move[a, b] + field.allowed[a, b] for a, b in itertools.pairwise(path))
            return field.begin[path[0]] + moves + sum(score[t, label] for t, label in enumerate(path))

        best = max(total(path) for path in itertools.product(range(n), repeat=len(words)))
        assert np.isclose(total(own), best)


def test_slices_cover_all_texts(monkeypatch):
    monkeypatch.setattr(personal_data, "SLICE_CHARACTERS", 10)
    texts = ["", "a" * 30, "b" * 4, "c" * 6, "d", "", "e" * 11]
    parts = [texts[part] for part in personal_data.slices(texts)]
    assert list(itertools.chain.from_iterable(parts)) == texts
    assert all(len("".join(part)) <= 10 or len([t for t in part if t]) == 1 for part in parts)
    assert list(personal_data.slices([])) == [slice(0, 0)]
