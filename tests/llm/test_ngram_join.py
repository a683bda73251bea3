"""Groups found by the n-gram join against all pairs compared one by one."""

import random
import re

import pytest

from workforce.llm.ngram_join import drop_near_duplicates, lane_count, ngram_components

SCHEMA = "doc_id long, text string, set_id long"


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def expected(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {(i, len(sets[i]), group[i]) for i in sets}


def family(rng, words, copies, edits):
    """A made-up text and copies of copies, each with a few words changed."""
    texts = [[f"w{rng.randrange(500)}" for _ in range(words)]]
    for _ in range(copies):
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(500)}"
        texts.append(text)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (4, 85), (2, 50)])
def test_groups_equal_comparing_all_pairs(spark, words, percent):
    rng = random.Random(words)
    texts = [t for n in (3, 6, 9, 20, 40, 41, 90, 300, 900) for t in family(rng, n, 12, 1 + n // 40)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "A  b\tc D e", "é Ü é Ü é", "É ü É ü É", "x " * 3000, "x " * 9]
    rows = [(k, t) for k, t in enumerate(texts)]
    found = ngram_components(spark.createDataFrame([(i, t, 7) for i, t in rows], SCHEMA).repartition(5), words, percent)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert {tuple(r) for r in found.collect()} == expected(rows, words, percent)


def test_repeated_and_null_ids_keep_their_rows(spark):
    rows = [(3, "a b c d e f", 1), (3, "a b c d e f", 1), (2, "A B C D E F", 1), (None, "a b c d e f", 1), (None, None, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, ngram_components(df).collect()), key=str)
    assert found == sorted([(3, 2, 2), (3, 2, 2), (2, 2, 2), (None, 2, 2), (None, 0, None)], key=str)
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[2], rows[3], rows[4]], key=str)


def test_empty_table(spark):
    assert ngram_components(spark.createDataFrame([], SCHEMA)).collect() == []


def test_lanes_outnumber_the_differences_of_small_sets():
    assert lane_count(5, 85) == 0
    for size in range(7, 300):
        differing = 2 * size * 15 // 185
        assert lane_count(size, 85) >= min(differing + 2, 64) or differing == 0
