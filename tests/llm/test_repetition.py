"""Repeated passages inside texts, against plain counting on small made-up texts."""

import random
import re

import numpy as np

from workforce.llm.repetition import judged, longest_repeats, repetition

ODD_TEXTS = [
    None, "", " \n\t ", "one", "a " * 40, "x\n\nx\n \nx \nx", "\n".join(["same line here"] * 9), "é#* $%&|<> ü b c 漢字 🎉",
    " ".join(str(k % 70) for k in range(200)), " ".join(str(k) for k in range(3000)) + " 5 6 7 8 9 10 11 12",
]


def plain(text):
    """The same counts, window by window."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for k in range(len(words) - 7):
        windows.setdefault(tuple(words[k : k + 8]), []).append(k)
    covered = {k + i for places in windows.values() if len(places) > 1 for k in places for i in range(8)}
    seen, dups = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dups += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(covered), failed


def test_counts_equal_plain_ones(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [" ".join(rng.choice("ab") for _ in range(rng.randrange(90))) for _ in range(60)]
    texts += [" ".join(rng.choices("abcdefgh", k=rng.randrange(300))) for _ in range(60)] + ODD_TEXTS
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, n_words int, repeats int")
    found = {r.doc_id: r for r in judged(repetition(docs.repartition(3))).collect()}
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {k: tuple(found[k][c] for c in columns) for k in found} == {k: plain(t) for k, t in enumerate(texts)}
    assert repetition(docs.limit(0)).collect() == []


def test_a_long_repeat_rejects_a_text(spark):
    words = [f"w{k}" for k in range(1000)]
    rows = [(1, " ".join(words + words[100:151])), (2, " ".join(words + words[100:150])), (3, " ".join(words))]
    found = {r.doc_id: r for r in judged(repetition(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert [(found[k].longest_repeat, found[k].kept) for k in (1, 2, 3)] == [(51, False), (50, True), (0, True)]
    assert [tuple(s) for s in found[1].repeats] == [(100, 51), (1000, 51)]


def test_longest_repeats_equal_comparing_all_positions():
    rng = np.random.default_rng(5)
    for size in (1, 2, 30, 120):
        symbols = np.append(rng.integers(0, 3, size), 99).astype(np.uint64)
        text = symbols.tolist()

        def common(a, b):
            length = 0
            while max(a, b) + length < len(text) and text[a + length] == text[b + length]:
                length += 1
            return length

        best = [max((common(a, b) for b in range(len(text)) if b != a), default=0) for a in range(len(text))]
        for least in (1, 3, 4):
            assert longest_repeats(symbols, least).tolist() == [x if x >= least else 0 for x in best]
