"""Toxic documents, found also where insults are written in disguise.

Writers hide insults behind digits and symbols (``m0r0n``), spaces (``s c u m``) and
repeated letters (``stuuupid``). Each suspicious word is read as a noisy channel's
output: a lattice of the letters that each character may stand for, decoded by Viterbi
search under a character model of the corpus. Words and word beginnings that mark toxic
documents then score the restored text.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.words import small_batches, word_hashes

# Letters that digits and symbols stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¥": "y",
}
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_N = len(LETTERS) + 1
# Symbols that stand for a letter or for nothing at either end of a word.
_OUTER = "$!("
# The most labelled documents that the word weights are learnt from, and the most weights.
MOST_LABELLED = 500_000
MOST_WEIGHTS = 100_000
BEGINNINGS = (4, 5, 6)
# Bytes of text that a task reads at once; what it makes of them takes a hundred times as much memory.
_TEXT_AT_ONCE = 1 << 20
_LEAST_DOCUMENTS = 4
_LEAST_EVIDENCE = 25.0
_LEAST_WEIGHT = 3.5

_DISGUISED = r"\p{L}[^\p{L}]|[^\p{L}]\p{L}|" + "|".join(c * 3 for c in "abcdefghijklmnopqrstuvwxyz")


def _letter_codes() -> np.ndarray:
    codes = np.zeros(0x110000, np.uint8)
    codes[[ord(c) for c in LETTERS]] = np.arange(1, _N)
    return codes


def letter_counts(docs: DataFrame) -> DataFrame:
    """How often each three letters in a row occur in the words of all texts: ``(letters, times)``.

    Letters are numbered from 1 in :data:`LETTERS`; 0 stands for a word's edge and every other character.
    """

    def count(batches):
        codes = _letter_codes()
        for batch in small_batches(batches, most=_TEXT_AT_ONCE):
            words = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(batch.column(0).cast(pa.large_string()), ""))).flatten().dictionary_encode()
            times = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            letters = codes[np.frombuffer("  ".join(["", *words.dictionary.to_numpy(zero_copy_only=False), ""]).encode("utf-32-le"), np.uint32)].astype(np.int64)
            weights = np.repeat(np.append(times, 0), np.append(pc.utf8_length(words.dictionary).to_numpy(), 0) + 2)
            triples = (letters[:-2] * _N + letters[1:-1]) * _N + letters[2:]
            found = np.bincount(triples, np.resize(weights, len(triples)), _N**3)
            kept = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(found[kept].astype(np.int64))], names=["letters", "times"])

    return docs.select("text").mapInArrow(count, "letters long, times long").groupBy("letters").agg(F.sum("times").alias("times"))


class CharacterModel:
    """Probability of a letter after two others, learnt from counts of three letters in a row."""

    def __init__(self, letters: np.ndarray, times: np.ndarray):
        counts = np.zeros(_N**3)
        counts[letters] = times
        counts = counts.reshape(_N, _N, _N)
        after_one = counts.sum(0) + 0.01
        after_one /= after_one.sum(1, keepdims=True)
        smoothed = counts + 5 * after_one
        self.log = np.log(smoothed / smoothed.sum(2, keepdims=True)).astype(np.float32)

    def restore(self, word: str, spaced: bool = False) -> list[str]:
        """The likeliest plain words behind a disguised one, or behind letters that were ``spaced`` out."""
        code = {c: k for k, c in enumerate(LETTERS, 1)}
        core = word.strip(_OUTER)
        start = word.find(core)
        inner, at = range(start, start + len(core)), 0
        # Each path ends in a chain of pieces, so that long words take no longer a letter.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        runs = [(char, sum(1 for _ in run)) for char, run in groupby(word)]
        if spaced:
            runs = [piece for char, times in runs for piece in ([(char, times)] if times > 2 else [(char, 1)] * times)]
        for char, times in runs:
            letters = char if char in code else STANDS_FOR.get(char, "")
            # Letters written three times or more stand for one or two; other characters are filling.
            options = [c * n for c in letters for n in ((1, 2) if times > 2 else (times,))] or [""]
            if letters and at not in inner:
                options.append("")
            at += times
            longer: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, chain) in paths.items():
                for option in options:
                    x, y, total = a, b, score
                    for c in option:
                        # An average letter costs about 2.3; without this bonus, short readings would always win.
                        total += float(self.log[x, y, code[c]]) + 2.3
                        x, y = y, code[c]
                    if total > longer.get((x, y), (-np.inf, None))[0]:
                        longer[x, y] = total, (chain, option)
                    # A word may end after a spaced letter and at filling.
                    if (spaced or not letters) and y:
                        total += float(self.log[x, y, 0])
                        if total > longer.get((0, 0), (-np.inf, None))[0]:
                            longer[0, 0] = total, (chain, option + " ")
            paths = longer
        ends = ((score + (float(self.log[a, b, 0]) if b else 0), chain) for (a, b), (score, chain) in paths.items())
        chain, pieces = max(ends, key=lambda end: end[0])[1], []
        while chain:
            chain, piece = chain
            pieces.append(piece)
        return "".join(reversed(pieces)).split()


class _Reader:
    """Turns a column of texts into the hashed features of its restored words."""

    def __init__(self, model: CharacterModel):
        self.model = model
        self.restored: dict[tuple[str, bool], list[str]] = {}

    def _restore(self, word: str, spaced: bool = False) -> list[str]:
        if (word, spaced) not in self.restored:
            if len(self.restored) > 1 << 18:
                self.restored.clear()
            self.restored[word, spaced] = self.model.restore(word, spaced)
        return self.restored[word, spaced]

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the features of each distinct word (one row a word), and which text has which word, each pair once."""
        split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
        words = split.flatten().dictionary_encode()
        plain = pc.utf8_trim(words.dictionary, ".,;:?\"')[]{}*%&#~-_<>/")
        disguised = np.flatnonzero(pc.match_substring_regex(plain, _DISGUISED).to_numpy(zero_copy_only=False))
        plain_names = plain.to_numpy(zero_copy_only=False)
        names = plain_names.copy()
        word = words.indices.to_numpy()
        doc = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        several = {}
        for k in disguised:
            parts = self._restore(names[k])
            names[k] = "".join(parts)
            if len(parts) > 1:
                several[k] = parts
        found = [(doc[at], part) for at in np.flatnonzero(np.isin(word, list(several))) for part in several[word[at]]]
        # Single letters in a row are spaced-out words: one, or as many as read best.
        single = pc.equal(pc.utf8_length(plain), 1).to_numpy(zero_copy_only=False)[word].astype(bool)
        cuts = np.flatnonzero((single[1:] != single[:-1]) | (doc[1:] != doc[:-1])) + 1
        for low, high in zip([0, *cuts], [*cuts, len(word)], strict=True):
            if high - low >= 3 and single[low]:
                letters = "".join(plain_names[word[low:high]])
                found += [(doc[low], part) for part in {"".join(self._restore(letters)), *self._restore(letters, spaced=True)}]
        if found:
            places = {part: len(names) + k for k, part in enumerate(dict.fromkeys(part for _, part in found))}
            names = np.append(names, np.array(list(places), object))
            word = np.append(word, [places[part] for _, part in found])
            doc = np.append(doc, [at for at, _ in found])
        names = pa.array(names, pa.large_string())
        long_enough = pc.utf8_length(names).to_numpy()
        columns = [names, *(pc.utf8_slice_codeunits(names, 0, n) for n in BEGINNINGS)]
        hashed = np.zeros((len(names), len(columns)), np.uint64)
        for k, (column, least) in enumerate(zip(columns, (0, *BEGINNINGS), strict=True)):
            filled = (long_enough > least) & ~pc.match_substring_regex(column, r"[\x00-\x20]").to_numpy(zero_copy_only=False)
            hashed[filled, k] = word_hashes(column.filter(pa.array(filled)))[0] + np.uint64(k)
        # Texts repeat their words: one place a pair, not one an occurrence, keeps what follows small.
        pairs = doc * max(1, len(names)) + word
        pairs.sort()
        doc, word = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], max(1, len(names)))
        return hashed, doc, word


def _distinct(doc: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once for each text."""
    order = np.lexsort((doc, feature))
    doc, feature = doc[order], feature[order]
    first = np.append(True, (doc[1:] != doc[:-1]) | (feature[1:] != feature[:-1])) & (feature != 0)
    return doc[first], feature[first]


def _document_counts(docs: DataFrame, model: CharacterModel, wanted: np.ndarray | None = None) -> DataFrame:
    """In how many texts each feature occurs; only ``wanted`` ones (sorted), if given."""

    def count(batches):
        reader = _Reader(model)
        for batch in small_batches(batches, most=_TEXT_AT_ONCE):
            hashed, doc, word = reader.features(batch.column(0))
            doc, feature = np.repeat(doc, hashed.shape[1]), hashed[word].ravel()
            if wanted is not None:
                known = _find(wanted, feature) >= 0
                doc, feature = doc[known], feature[known]
            found, times = np.unique(_distinct(doc, feature)[1], return_counts=True) if len(feature) else (feature, feature)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))], names=["feature", "docs"])

    return docs.select("text").mapInArrow(count, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs"))


def _find(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of values in a sorted array, -1 where missing."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


class ToxicityModel:
    """Weights of features that occur more often in toxic documents than chance allows."""

    def __init__(self, characters: CharacterModel, features: np.ndarray, weights: np.ndarray, bias: float):
        self.characters, self.features, self.weights, self.bias = characters, features, weights, bias

    @classmethod
    def fit(cls, docs: DataFrame, labelled: DataFrame) -> "ToxicityModel":
        """Learn from ``labelled(text, toxic)``; the character model is learnt from all of ``docs``.

        Without toxic or without clean examples every document gets the same score.
        """
        counted = letter_counts(docs).toPandas()
        characters = CharacterModel(counted["letters"].to_numpy(np.int64), counted["times"].to_numpy(float))
        totals = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
        bad, good = totals.get(1, 0), totals.get(0, 0)
        bias = float(np.log((bad + 1) / (good + 1)))
        marks = _document_counts(labelled.filter("toxic = 1"), characters).filter(F.col("docs") >= _LEAST_DOCUMENTS)
        marks = marks.orderBy(F.desc("docs"), "feature").limit(MOST_WEIGHTS).toPandas()
        features = marks["feature"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(features)
        features, in_bad = features[order], marks["docs"].to_numpy(float)[order]
        in_good = np.zeros(len(features))
        clean = _document_counts(labelled.filter("toxic = 0"), characters, features).toPandas()
        in_good[_find(features, clean["feature"].to_numpy(np.int64).view(np.uint64))] = clean["docs"]
        weights = np.log((in_bad + 0.5) / (bad + 1)) - np.log((in_good + 0.5) / (good + 1))
        expected = (in_bad + in_good) * bad / max(1, bad + good)
        evidence = 2 * in_bad * np.log(np.maximum(in_bad, 1) / np.maximum(expected, 1e-9))
        kept = (weights > _LEAST_WEIGHT) & (evidence > _LEAST_EVIDENCE)
        model = cls(characters, features[kept], weights[kept], 0.0)
        model.bias = model._fitted_bias(labelled) if bad and good else bias
        return model

    def _fitted_bias(self, labelled: DataFrame) -> float:
        """The bias that sets a score of 0.5 where it misjudges the fewest labelled documents."""
        score = F.least("score", F.lit(1 - 1e-12))
        total = F.round(F.log(score / (1 - score)), 1).alias("total")
        counts = self.score(labelled).groupBy(total).agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).orderBy("total").toPandas()
        bad, good = counts["bad"].to_numpy(float), (counts["all"] - counts["bad"]).to_numpy(float)
        wrong = bad.cumsum() + good.sum() - good.cumsum()
        best = np.flatnonzero(wrong == wrong.min())
        totals = np.append(counts["total"].to_numpy(float), counts["total"].max() + 2)
        return -float(totals[best[0]] + totals[best[-1] + 1]) / 2

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, to ``docs``, which has ``text`` and any other columns."""
        features, weights, bias, characters = self.features, self.weights, self.bias, self.characters
        place = docs.columns.index("text")

        def read(batches):
            reader = _Reader(characters)
            for batch in small_batches(batches, place, _TEXT_AT_ONCE):
                hashed, doc, word = reader.features(batch.column(place))
                at = _find(features, hashed.ravel()).reshape(hashed.shape)
                # A word counts by its strongest feature, and once a document.
                best = np.where(at >= 0, weights[at], 0).max(1) if len(weights) else np.zeros(len(hashed))
                marked = best[word] > 0
                total = np.bincount(doc[marked], best[word[marked]], batch.num_rows) + bias
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-total)))], names=[*batch.schema.names, "score"])

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
        return docs.mapInArrow(read, f"{schema}, score double")


def _training_rows(docs: DataFrame, labels: DataFrame, used: Column) -> DataFrame:
    """At most :data:`MOST_LABELLED` labelled documents, chosen by a hash of their ids."""
    chosen = labels.filter("toxic in (0, 1)").filter(used).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that never sees the labels of one document in five.

    Returns ``doc_id``, ``held_out`` (the document's label was not used), ``score`` (0 to
    1, higher for likelier toxic) and ``predicted`` (1 from a score of 0.5). A null or
    empty text gets the share of toxic documents as its score. A null id is not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = ToxicityModel.fit(docs, _training_rows(docs, labels, ~held_out))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that score below 0.5, with all their columns. Those without text stay unless most labels are toxic."""
    model = ToxicityModel.fit(docs, _training_rows(docs, labels, F.lit(True)))
    # Numbered names leave room for the score, and each text goes through the tasks only once.
    numbered = docs.toDF(*("text" if name.lower() == "text" else f"c{k}" for k, name in enumerate(docs.columns)))
    return model.score(numbered).filter("score < 0.5").drop("score").toDF(*docs.columns)


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity, learning from their labels."""
    return toxicity_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
