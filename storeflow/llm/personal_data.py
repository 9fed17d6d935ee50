"""Find personal data by fixed patterns and by a conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual form. The random field labels every word of a text by its shape and
those of its neighbours, and so adds forms that the patterns miss, such as phone numbers
without a country code. It is trained from the small labelled table below.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so looking back saves trying.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Made-up examples to learn from: [kind text] marks personal data.
LABELLED = """
call me at [phone 555-010-4477] after six
call [phone (555) 010-2291] or write
phone [phone 030 555 0199] in the office
his number is [phone 5550104477] now
tel. [phone 020.555.0142] ask for her
ring [phone (020) 555 0183] today
fax [phone 0555/010447] or mail
text [phone 555 010 8832] please
reach us on [phone 01 55 50 10 44] any day
mobile [phone 0155-5010448]
write to [email ana @ example.com] soon
mail [email joao.silva @example.org] about it
contact [email sales@ example.net] for prices
send it to [email maria(at)example.com@mail] today
card [card 4000.0012.3456.7899] was charged
pay with [card 4000 0012  3456 7899] please
charged to [card 4000_0012_3456_7899] on monday
card no [card 4000/0012/3456/7899] expired
host [ip 10 . 0 . 0 . 12] is down
from [ip 10,0,0,12] to the server
the meeting is on 2024-05-17 at noon
it was 12/05/2024 when they left
order 4711 has 3 items for 99.95 in total
version 2.0 of the licence and 4.0 of the other
chapter 12 has 48 pages and 7 tables
between 1998 and 2004 prices rose by 3.5 percent
see page 214 or section 3.2.1 for more
about 1,250,000 people live there
the score was 3:2 after 90 minutes
room 12b is on floor 3
item no. 100200300 is sold out
order number 2024000123 was sent on 03.04.2024
it costs 1.299,00 or 1299.00 with tax
at 10:30 the 42 bus leaves from stop 7
@ 5 each they sold 20
follow @someone and 30 others
a 50-50 chance on 24-25 may
serial 12-3456-78 and code 9981
add 250 ml of milk and 100 g of sugar
isbn 978-3-16-148410-0 was printed in 1999
"""

WORDS = re.compile(r"\S+")
TRIGGERS = re.compile(r"[0-9@]")

LABELS = ["other", *(f"{part} {kind}" for kind in KINDS for part in ("first", "next"))]
SLOTS = 1 << 14
ROUNDS = 150
BATCH_CELLS = 100_000
SLICE_CHARACTERS = 2_000_000  # decoded at once; a longer text is a slice of its own


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def valid(kind: str, text: str) -> bool:
    """Whether the digits of a match fit its kind."""
    if kind == "ip":
        return all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in re.findall("[0-9]+", text))
    digits = digits_of(text)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every pattern match, per kind from left to right."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        # The local part reaches back as far as its characters do.
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            spans.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        spans += [(*m.span(), kind) for m in pattern.finditer(text) if valid(kind, m.group())]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def shape(word: str) -> str:
    """Letters as x, digits as 9, long runs shortened to four."""
    out = re.sub(r"[^\W\d_]", "x", word[:40])
    return re.sub(r"(x)\1{4,}", r"xxxx", re.sub(r"\d", "9", out))


@lru_cache(maxsize=100_000)
def _slots(word: str, where: int) -> tuple[int, ...]:
    """Weight slots of what one word tells about the word ``where`` places before it."""
    form = shape(word)
    facts = [form, f"digits {len(digits_of(word))}", f"ends {form[:1]} {form[-1:]}",
             "".join(sorted(set(form) - {"x"}))]
    return tuple(crc32(f"{where} {fact}".encode()) % SLOTS for fact in facts)


def slots(words: list[str]) -> np.ndarray:
    padded = ["", *words, ""]
    return np.array([_slots(padded[i], -1) + _slots(padded[i + 1], 0) + _slots(padded[i + 2], 1)
                     for i in range(len(words))])


class RandomField:
    """Weights of a linear-chain conditional random field."""

    def __init__(self, examples: list[tuple[list[str], list[int]]]):
        n = len(LABELS)
        self.emit, self.move = np.zeros((SLOTS, n)), np.zeros((n, n))
        # "next" follows only "first" or "next" of its kind, and starts no text.
        self.allowed = np.zeros((n, n))
        for label in range(2, n, 2):
            self.allowed[[i for i in range(n) if i not in (label - 1, label)], label] = -1e4
        self.begin = np.where(np.arange(n) % 2 * 1 + (np.arange(n) == 0), 0.0, -1e4)
        prepared = [(slots(words), np.array(labels)) for words, labels in examples]
        for step in range(ROUNDS):
            rate = 0.5 / (1 + step / 30)
            emit, move = np.zeros_like(self.emit), np.zeros_like(self.move)
            for where, labels in prepared:
                miss, miss_moves = self._gradient(where, labels)
                np.add.at(emit, where.ravel(), np.repeat(miss, where.shape[1], axis=0))
                move += miss_moves
            self.emit += rate * (emit / 4 - 0.01 * self.emit)
            self.move += rate * (move / 4 - 0.01 * self.move)

    def _gradient(self, where: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Observed minus expected labels and moves, by the forward-backward sums."""
        score, move = self.emit[where].sum(axis=1), self.move + self.allowed
        forward, backward = score.copy(), np.zeros_like(score)
        forward[0] += self.begin
        for t in range(1, len(score)):
            forward[t] += np.logaddexp.reduce(forward[t - 1][:, None] + move, axis=0)
        for t in range(len(score) - 2, -1, -1):
            backward[t] = np.logaddexp.reduce(move + score[t + 1] + backward[t + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        expected = np.exp(forward + backward - total)
        moves = np.zeros_like(move)
        for t in range(1, len(score)):
            moves -= np.exp(forward[t - 1][:, None] + move + score[t] + backward[t] - total)
            moves[labels[t - 1], labels[t]] += 1
        return np.eye(len(LABELS))[labels] - expected, moves

    def scores(self, texts: list[list[str]]) -> list[np.ndarray]:
        """What each word and its neighbours say about each label; different words are looked up once."""
        flat = np.array(["", *chain.from_iterable([*words, ""] for words in texts)], dtype=object)
        codes, names = pd.factorize(flat)
        before, own, after = (self.emit[np.array([_slots(name, where) for name in names])].sum(axis=1) for where in (-1, 0, 1))
        score = before[codes[:-2]] + own[codes[1:-1]] + after[codes[2:]]
        ends = np.cumsum([len(words) + 1 for words in texts])
        return [score[end - len(words) - 1:end - 1] for words, end in zip(texts, ends, strict=True)]

    def label(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The best labels of each list of words, by Viterbi over many lists at once."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(texts)
        told = self.scores(texts) if texts else []
        order = sorted((i for i in range(len(texts)) if texts[i]), key=lambda i: -len(texts[i]))
        step = (self.move + self.allowed).T
        while order:
            longest = len(texts[order[0]])
            some, order = order[:max(1, BATCH_CELLS // longest)], order[max(1, BATCH_CELLS // longest):]
            # Longer texts come first, so those that still go on are always the first rows.
            lengths = np.array([len(texts[i]) for i in some])
            going = np.searchsorted(-lengths, -np.arange(longest))
            score = np.zeros((longest, len(some), len(LABELS)))
            for row, i in enumerate(some):
                score[:len(texts[i]), row] = told[i]
            best, came = score[0] + self.begin, np.zeros(score.shape, np.int8)
            for t in range(1, longest):
                n = going[t]
                paths = best[:n, None, :] + step
                came[t, :n] = paths.argmax(axis=2)
                best[:n] = paths.max(axis=2) + score[t, :n]
            labels, rows = np.zeros((longest, len(some)), int), np.arange(len(some))
            labels[lengths - 1, rows] = best.argmax(axis=1)
            for t in range(longest - 1, 0, -1):
                n = going[t]
                labels[t - 1, :n] = came[t, rows[:n], labels[t, :n]]
            for row, i in enumerate(some):
                out[i] = labels[:len(texts[i]), row]
        return out


def labelled_examples(table: str = LABELLED) -> list[tuple[list[str], list[int]]]:
    """Words and label numbers of each line of a labelled table."""
    out = []
    for line in filter(None, table.splitlines()):
        words, labels = [], []
        for kind, marked, plain in re.findall(r"\[(\w+) ([^\]]*)\]|([^\[\]]+)", line):
            new = (marked or plain).split()
            first = LABELS.index(f"first {kind}") if kind else 0
            words += new
            labels += [first + (kind != "" and i > 0) for i in range(len(new))]
        out.append((words, labels))
    return out


@lru_cache(maxsize=1)
def trained() -> RandomField:
    return RandomField(labelled_examples())


def slices(texts: list[str]) -> Iterator[slice]:
    """Runs of texts that are decoded together, so that memory stays bounded."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_CHARACTERS:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    yield slice(start, len(texts))


def added_spans(texts: list[str], taken: list[list[tuple[int, int, str]]], field: RandomField) -> list[list[tuple[int, int, str]]]:
    """Spans that the random field finds in whole texts, outside those already taken."""
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    # Every span holds a digit or an @, so a text without either has none.
    marked = [i for i, text in enumerate(texts) if TRIGGERS.search(text)]
    labels = field.label([WORDS.findall(texts[i]) for i in marked])
    for i, own in zip(marked, labels, strict=True):
        starts = np.flatnonzero(own % 2 == 1)
        run = [m.span() for m in WORDS.finditer(texts[i])] if len(starts) else []
        for t in starts:
            last = t
            while last + 1 < len(run) and own[last + 1] == own[t] + 1:
                last += 1
            kind, start, end = KINDS[own[t] // 2], run[t][0], run[last][1]
            while end > start and texts[i][end - 1] in ".,;:!?":
                end -= 1
            if _plausible(kind, texts[i][start:end]) and not any(a < end and start < b for a, b, _ in taken[i]):
                found[i].append((start, end, kind))
    return found


def _plausible(kind: str, text: str) -> bool:
    if kind == "email":
        return "@" in text and "." in text
    if kind == "ip":
        return len(re.findall("[0-9]+", text)) == 4 and valid(kind, text)
    return valid(kind, text)


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Locate personal data in every whole text.

    Returns ``doc_id``; the pattern matches per kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``); ``base_sha256``, a digest of those matches;
    ``spans``, all matches and what the random field adds, as
    ``kind:start:end`` in code points; and ``n_added``. A missing text is empty.
    One row per input row.
    """
    field = docs.sparkSession.sparkContext.broadcast(trained())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            base = [pattern_spans(text) for text in texts]
            added = [spans for part in slices(texts) for spans in added_spans(texts[part], base[part], field.value)]
            rows = []
            for spans, more in zip(base, added, strict=True):
                kinds = [kind for _, _, kind in spans]
                every = sorted(spans + more, key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append((*(kinds.count(kind) for kind in KINDS),
                             hashlib.sha256(_joined(spans).encode()).hexdigest(), _joined(every), len(more)))
            out = pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_added"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                 "base_sha256 string, spans string, n_added long")


def documents_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
