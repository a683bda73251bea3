"""Benchmark passages inside documents, found although words were changed, dropped or added.

Edit distance has no direct hash. A random walk over a word sequence turns it into
one: at each step the walk notes the word it stands on, then moves on or stays,
as a random function of step and word decides. Two sequences a few edits apart walk
apart at an edit and soon meet again, so their notes differ in few places. Equality
on a few sampled places, repeated, then finds the pairs, and the true edit distance
is computed only for those.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.words import LETTERS, mix, small_batches, spaced_scripts, word_hashes

# Shorter passages have to occur word for word: an edit would leave too little of them.
LEAST_WORDS = 8
# At most one edited word in five.
WORDS_AN_EDIT = 5
WALKS, SAMPLES, PLACES = 3, 12, 3
# Benchmark words that are sent to the tasks at once; a larger benchmark takes several passes.
WORDS_A_PASS = 200_000
_GROWTH = 1.25
_FILTER_BITS = 22

_FOUND = "doc_id {id}, item_id {item}, edits int, first_word int, item_words int"


class Passages(NamedTuple):
    """Benchmark passages of similar length, prepared for the search."""

    ids: list
    words: list[np.ndarray]
    longest: int
    least_shared: int
    keys: np.ndarray
    owners: np.ndarray


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:])


def _walk_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Keys of the walks that begin at ``starts``: one row for each start, one column for each sample."""
    rng = np.random.default_rng(length)
    steps = 2 * length - 2 * (length // WORDS_AN_EDIT)
    keys = np.zeros((len(starts), WALKS * SAMPLES), np.uint64)
    for walk in range(WALKS):
        places = rng.integers(0, steps, (SAMPLES, PLACES))
        at = starts.copy()
        for step in range(steps):
            inside = at < ends
            word = np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(0))
            for sample, place in zip(*np.nonzero(places == step), strict=True):
                column = keys[:, walk * SAMPLES + sample]
                column += word * np.uint64(2 * place + 3)
            seed = np.uint64(rng.integers(1, 2**63))
            at += ((word ^ seed) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(63)).astype(np.int64)
    return mix(keys + np.arange(WALKS * SAMPLES, dtype=np.uint64))


class ShortPassages(NamedTuple):
    """Benchmark passages of one length that are searched for as they are, sorted by their keys."""

    size: int
    keys: np.ndarray
    ids: list


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A key for every run of ``size`` words."""
    count = max(0, len(words) - size + 1)
    runs = np.full(count, size, np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(3) + words[k : k + count])
    return runs


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(spaced_scripts(texts), LETTERS)


def _prepare(items: list[tuple]) -> tuple[list[Passages], list[ShortPassages]]:
    """Group passages by length and key each by its walks, or short ones by all their words."""
    hashes, first = _words(pa.array([text for _, text in items], pa.string()))
    words = [hashes[first[k] : first[k + 1]] for k in range(len(items))]
    groups: dict[int, list[int]] = {}
    short: dict[int, list[tuple]] = {}
    for k, w in enumerate(words):
        if len(w) >= LEAST_WORDS:
            groups.setdefault(int(np.log(len(w)) / np.log(_GROWTH)), []).append(k)
        elif len(w):
            short.setdefault(len(w), []).append((_runs(w, len(w))[0], k))
    exact = []
    for size, keyed in short.items():
        keyed.sort()
        exact.append(ShortPassages(size, np.array([key for key, _ in keyed], np.uint64), [items[k][0] for _, k in keyed]))
    found = []
    for members in groups.values():
        sizes = [len(words[k]) for k in members]
        joined = np.concatenate([words[k] for k in members])
        ends = np.cumsum(sizes)
        keys = _walk_keys(joined, ends - sizes, ends, min(sizes)).ravel()
        order = np.argsort(keys)
        # Each edit breaks two of a passage's word pairs at most; the rest must be there.
        shared = min(n - 1 - 2 * (n // WORDS_AN_EDIT) for n in sizes)
        found.append(Passages([items[k][0] for k in members], [words[k] for k in members], max(sizes), shared, keys[order], order // (WALKS * SAMPLES)))
    return found, exact


def _exact_matches(short: list[ShortPassages], hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple]:
    """The first place of every short passage in every text of a batch: text, passage, place and length."""
    for group in short:
        runs = _runs(hashes, group.size)
        at = np.searchsorted(group.keys, runs)
        starts = np.flatnonzero(np.append(group.keys, np.uint64(0))[at] == runs)
        starts = starts[at[starts] < len(group.keys)]
        doc = np.searchsorted(first, starts, "right") - 1
        whole = starts + group.size <= first[doc + 1]
        doc, starts = doc[whole], starts[whole]
        _, once = np.unique(doc * len(group.keys) + at[starts], return_index=True)
        for d, start in zip(doc[once].tolist(), starts[once].tolist(), strict=True):
            for k in range(at[start], np.searchsorted(group.keys, runs[start], "right")):
                yield d, group.ids[k], start, group.size


def edit_distance_within(passage: np.ndarray, text: np.ndarray) -> int:
    """The fewest word edits that turn ``passage`` into some stretch of ``text``."""
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for k, word in enumerate(passage, 1):
        best = np.append(k, np.minimum(row[1:] + 1, row[:-1] + (text != word)))
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.min())


def _search(groups: list[Passages], wanted: np.ndarray):
    """Best match of every passage in every text of a batch."""

    def matches(hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple]:
        if len(hashes) < 2:
            return
        seen = np.append(0, wanted[(_pairs(hashes) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)].cumsum(dtype=np.int32))
        for group in groups:
            until = np.minimum(np.arange(len(seen)) + group.longest + group.longest // WORDS_AN_EDIT, len(seen) - 1)
            starts = np.flatnonzero(seen[until] - seen >= group.least_shared)
            if not len(starts):
                continue
            doc = np.searchsorted(first, starts, "right") - 1
            keys = _walk_keys(hashes, starts, first[doc + 1], min(map(len, group.words)))
            low, high = np.searchsorted(group.keys, keys, "left"), np.searchsorted(group.keys, keys, "right")
            count = high - low
            which = np.repeat(np.arange(len(starts)), count.sum(1))
            at = np.repeat(low.ravel(), count.ravel()) + np.arange(count.sum()) - np.repeat(count.ravel().cumsum() - count.ravel(), count.ravel())
            for owner, k in np.unique(np.stack((group.owners[at], which), 1), axis=0):
                yield int(doc[k]), int(starts[k]), group.ids[owner], group.words[owner]

    return matches


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Benchmark passages that occur in documents with at most one edited word in five.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits,
    in lower case for ``A-Z``, and single characters in scripts that write no spaces;
    punctuation and line breaks do not matter. Returns one
    row for each document row and passage found in it: ``doc_id``, ``item_id``,
    ``edits`` (the fewest word edits), ``first_word`` (the position of the word near
    which the best match begins) and ``item_words``. Null and empty texts match
    nothing. Passages of fewer than eight words have to occur unchanged. Documents are read
    once for every 200,000 words of benchmark.

    A stretch of text is looked at only where enough neighbouring words are neighbours
    in some passage too, which every match fulfils.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.select("item_id", F.col("text").alias("text"))
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = _FOUND.format(id=kinds[0], item=kinds[1])
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items):
        found = found.unionByName(docs.mapInArrow(_finder(*_prepare(block), kinds[1]), schema))
    return found


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    block, words = [], 0
    for row in items.filter("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        # Some scripts write no spaces between words.
        words += max(len(row["text"].split()), len(row["text"].encode()) // 16)
        if words >= WORDS_A_PASS:
            yield block
            block, words = [], 0
    if block:
        yield block


def _finder(groups: list[Passages], short: list[ShortPassages], item_type: str):
    def find(batches):
        wanted = np.zeros(1 << _FILTER_BITS, bool)
        for group in groups:
            for words in group.words:
                wanted[(_pairs(words) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        search = _search(groups, wanted)
        for batch in small_batches(batches, 1):
            hashes, first = _words(batch.column(1))
            best = {(doc, item): (0, start, size) for doc, item, start, size in _exact_matches(short, hashes, first)}
            tried: dict[tuple, int] = {}
            for doc, start, item, words in search(hashes, first):
                slack = len(words) // WORDS_AN_EDIT
                if start <= tried.get((doc, item), -1):
                    continue
                # One look covers the starts that follow closely.
                tried[doc, item] = start + slack
                stretch = hashes[max(first[doc], start - slack) : min(first[doc + 1], start + len(words) + 2 * slack)]
                # An edit takes one distinct word of the passage away at most.
                if len(set(words.tolist()).difference(stretch.tolist())) > slack:
                    continue
                edits = edit_distance_within(words, stretch)
                if edits <= slack and (edits, start) < best.get((doc, item), (slack + 1, 0))[:2]:
                    best[doc, item] = edits, start, len(words)
            rows = [(batch.column(0)[d].as_py(), i, e, int(s - first[d]), n) for (d, i), (e, s, n) in best.items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [batch.schema.types[0], pa.string() if item_type == "string" else pa.int64(), *[pa.int32()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "item_id", "edits", "first_word", "item_words"])

    return find


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the documents in which no benchmark passage was found; those without id stay."""
    found = contaminated(docs, benchmark, id_column, text_column).select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(found, id_column, "left_anti")


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Every benchmark passage found in every document."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
