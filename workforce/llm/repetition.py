"""Texts that repeat themselves, found with a suffix array over their words.

Sorting all suffixes of a text puts equal passages side by side. Neighbours with a long
common prefix form intervals, one for each maximal repeated passage. The deepest interval
that a suffix lies in is as long as its common prefix with the nearer neighbour, so these
lengths give every repeated passage without listing pairs of copies.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.words import WRITTEN, mix, small_batches, word_hashes

SYMBOLS = b"#*$%&|<>"
# A passage of fewer words is no repeat worth counting.
LEAST_WORDS = 8
# The largest share of a text's words that may lie in repeated passages, and the longest such passage.
MOST_REPEATED = 0.3
LONGEST_REPEAT = 50
# Texts of fewer words say too little to be judged.
SHORTEST_TEXT = 20

FACTS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, longest_repeat long, "
    "repeats array<struct<first: long, length: long>>"
)


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of all suffixes, and names of their first 1, 2, 4, ... symbols.

    Two positions share a name exactly where those symbols are equal. The last symbol must
    occur once. Each round sorts only suffixes that are still tied. Symbols sort by value.
    """
    order = np.argsort(symbols, kind="stable")
    places = np.arange(len(symbols))

    def first_of_run(keys):
        new = np.append(True, keys[1:] != keys[:-1])
        return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0)), ~(new & np.append(new[1:], True))

    starts, tied = first_of_run(symbols[order])
    name = np.empty_like(places)
    name[order] = starts
    names, open_places = [name.copy()], places[tied]
    while len(open_places):
        span = 1 << (len(names) - 1)
        at = order[open_places]
        keys = name[at] * len(symbols) + name[at + span]
        by_key = np.argsort(keys, kind="stable")
        order[open_places] = at[by_key]
        starts, tied = first_of_run(keys[by_key])
        name[order[open_places]] = open_places[starts]
        names.append(name.copy())
        open_places = open_places[tied]
    return order, names


def longest_repeats(symbols: np.ndarray, least: int) -> np.ndarray:
    """For each position, the longest passage from there on that occurs elsewhere too; 0 where it is under ``least``."""
    order, names = suffix_array(symbols)
    longest = np.zeros(len(symbols), np.int64)
    level = int(np.log2(least))
    if level >= len(names):
        return longest
    near = names[level][order]
    pair = np.flatnonzero(near[1:] == near[:-1])
    a, b = order[pair], order[pair + 1]
    common = np.zeros(len(pair), np.int64)
    for k in range(len(names) - 1, -1, -1):
        common += (names[k][a + common] == names[k][b + common]).astype(np.int64) << k
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return np.where(longest >= least, longest, 0)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """How many lines with a word equal an earlier line of the same text."""
    lines = pc.split_pattern(texts, "\n")
    coded = lines.flatten().dictionary_encode()
    worded = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    code = coded.indices.to_numpy()
    owner = pc.list_parent_indices(lines).to_numpy()[worded[code]]
    code = code[worded[code]]
    distinct = np.unique(owner * (len(worded) + 1) + code) // (len(worded) + 1)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _facts(least: int):
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    # One byte of each character of a word: not white space, and no continuation byte.
    letter = WRITTEN.inside & (np.arange(256) & 0xC0 != 0x80)

    def of_batch(batch):
        texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
        words, first = word_hashes(texts, WRITTEN)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]

        def counted(kind):
            return np.diff(np.append(0, kind[data].cumsum(dtype=np.int64))[offsets - offsets[0]])

        # Words count as equal within one text only, and a symbol of its own closes each text.
        count = np.diff(first)
        text = np.repeat(np.arange(len(texts)), count + 1)
        ends = first[1:] + np.arange(len(texts))
        symbols = np.zeros(len(text), np.uint64)
        symbols[np.delete(np.arange(len(text)), ends)] = words
        symbols = mix(symbols + mix(text.astype(np.uint64) + np.uint64(1)))
        longest = longest_repeats(symbols, least)

        reach = np.maximum.accumulate(np.arange(len(text)) + longest)
        inside = reach > np.arange(len(text))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
        begin, length = edges[::2], edges[1::2] - edges[::2]
        starts = ends - count
        spans = pa.StructArray.from_arrays([pa.array(begin - starts[text[begin]]), pa.array(length)], ["first", "length"])
        of_text = np.searchsorted(begin, np.append(starts, len(text))).astype(np.int32)
        most = np.maximum.reduceat(longest, starts)
        columns = [count, counted(letter), counted(symbol), _repeated_lines(texts), most]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns), pa.ListArray.from_arrays(of_text, spans)],
            names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "longest_repeat", "repeats"],
        )

    def run(batches):
        for batch in small_batches(batches, 1):
            yield of_batch(batch)

    return run


def repetition(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """What each document (``doc_id``, ``text``) repeats within itself, and counts of its words, symbols and lines.

    ``repeats`` holds the stretches of words that repeated passages of at least ``least_words``
    words cover, first copies included; ``longest_repeat`` is the longest such passage. Words
    compare as written. A null or empty text has no words and repeats nothing. Every text is
    judged whole and by itself, so repeated documents and very long ones need no special care.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(_facts(least_words), FACTS)


def judged(facts: DataFrame, most_repeated: float = MOST_REPEATED, longest_repeat: int = LONGEST_REPEAT) -> DataFrame:
    """Add ``n_repeat_words``, ``base_failed`` and ``kept`` to what :func:`repetition` found.

    A text fails where it has fewer than 20 words or more than 30 % of them lie in repeated
    passages; it is also rejected where it exceeds the given limits.
    """
    repeated = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["length"])
    failed = (F.col("n_words") < SHORTEST_TEXT) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    within = (F.col("n_repeat_words") <= most_repeated * F.col("n_words")) & (F.col("longest_repeat") <= longest_repeat)
    return facts.withColumn("n_repeat_words", repeated).withColumn("base_failed", failed).withColumn("kept", ~failed & within)


def document_rules(spark, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    found = judged(repetition(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat"
    )
