"""Lines that repeat across documents, exactly or nearly, removed after their first appearance.

An exact set-similarity join, written in DataFrame functions. A line is the set of its
runs of five words, ordered by the rarity of their words. Two lines similar enough to match
must share one of the rarest few runs of each, so only those prefixes are joined. Positions
in the prefixes, set sizes and a short bit sketch then rule out most pairs before the sets
are compared in full. A line needs one match only, so it is first compared with two earlier
lines of each run. Those left are semi-joined with all earlier lines, which returns each
line once, however many others are like it.
"""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.storage import stored
from workforce.operators.joins import join_lookup

WORDS = 5
PERCENT = 80
# The words used most are short in most languages. Words of fewer bytes count as common when runs are ordered by rarity.
_SHORT_WORD = 5
_SKETCH_LONGS = 4
_ALL = 1 << 30
_OTHER_SPACES = "\t\r\x0b\x0c\u00a0\u3000"
# Scripts that write no spaces between words; each of their characters counts as a word.
_FIRST_UNSPACED = "[\u0e00-\U0010ffff]"
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc, line_no, line, ...)`` for every line with words: in lower case, with one space between words."""
    # Texts are cleaned whole, before they are split: a later filter on lines cannot repeat these steps.
    texts = docs.withColumn("text", F.lower("text"))
    # Most texts need no regular expression.
    unspaced = F.col("text").rlike(_FIRST_UNSPACED)
    texts = texts.withColumn("text", F.when(unspaced, F.regexp_replace("text", _UNSPACED, " $0 ")).otherwise(F.col("text")))
    uneven = reduce(or_, (F.contains("text", F.lit(space)) for space in ("  ", *_OTHER_SPACES)))
    tidy = F.regexp_replace("text", f"[ {_OTHER_SPACES}]+", " ")
    texts = texts.withColumn("text", F.when(uneven, tidy).otherwise(F.col("text")))
    others = [name for name in docs.columns if name != "text"]
    lines = texts.select(*others, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.trim("line")).filter("line != ''")


def _with_runs(lines: DataFrame) -> DataFrame:
    """Add ``key``, which tells different lines apart, and ``runs``: the distinct runs of five words as hashes, rarest first.

    The top bits of a hash tell which of the run's words are common, so sorting puts rare
    runs first. Matches do not depend on the order, as long as it is the same for all lines.
    """

    def word(w: Column) -> Column:
        common = F.shiftleft((F.octet_length(w) < _SHORT_WORD).cast("long"), 62)
        return F.shiftrightunsigned(F.xxhash64(w), 2).bitwiseAND(F.lit((1 << 57) - 1)).bitwiseOR(common)

    def run(last: Column, i: Column) -> Column:
        words = [*(F.get("words", i + k) for k in range(WORDS - 1)), last]
        mixed = reduce(Column.bitwiseXOR, (F.shiftright(w, k) for k, w in enumerate(words)))
        return F.coalesce(mixed, F.lit(0).cast("long"))

    # Two hashes, so that different lines never count as equal.
    keyed = lines.withColumn("key", F.struct(F.xxhash64("line").alias("one"), F.xxhash64(F.lit(1), "line").alias("two")))
    hashed = keyed.withColumn("words", F.transform(F.split("line", " "), word)).drop("line")
    return hashed.withColumn("runs", F.sort_array(F.array_distinct(F.transform(F.slice("words", WORDS, _ALL), run)))).drop("words")


def _sketch(runs: Column) -> Column:
    """Parity bits of the runs; two lines differ in no more bits than in runs."""

    def flip(k: int):
        here = lambda r: F.shiftrightunsigned(r, 6).bitwiseAND(F.lit(_SKETCH_LONGS - 1)) == k
        bit = lambda r: F.call_function("shiftleft", F.lit(1).cast("long"), r.bitwiseAND(F.lit(63)).cast("int"))
        return lambda bits, r: F.when(here(r), bits.bitwiseXOR(bit(r))).otherwise(bits)

    return F.array(*(F.aggregate(runs, F.lit(0).cast("long"), flip(k)) for k in range(_SKETCH_LONGS)))


def _keyed_lines(docs: DataFrame) -> DataFrame:
    """Every line with words: where it is, its key, how many runs it has and by which of them it must be joined, so that no match is missed."""
    size = F.size("runs")
    needed = (size - F.ceil(size * PERCENT / 100) + 1).cast("int")
    return _with_runs(_lines(docs)).select("doc", "line_no", "key", size.alias("n"), F.slice("runs", F.lit(1), needed).alias("prefix"))


def _similar(docs: DataFrame, keyed: DataFrame, firsts: DataFrame) -> DataFrame:
    """Keys of lines that are similar to a line whose first appearance is earlier."""
    # A line of fewer than five words is a single run, so it is similar to equal lines only.
    entries = keyed.select("key", "n", F.posexplode("prefix").alias("place", "run"))
    one = F.col("key.one")
    repeated = entries.groupBy("run").agg(F.min(one).alias("low"), F.max(one).alias("high")).filter("low < high").select("run")
    # Few runs are shared, so their hashes mostly fit a broadcast and the other runs need not be shuffled again.
    repeated = stored(repeated, "repeated-runs")
    entries = stored(join_lookup(entries, repeated, "run", max_broadcast_rows=2_000_000).distinct(), "shared-runs")

    # The few lines left are read again, with all their runs.
    wanted = entries.select("key").distinct().join(firsts, "key").groupBy("first.doc").agg(F.collect_set("first.line_no").alias("numbers"))
    texts = join_lookup(docs, stored(wanted, "candidates"), "doc", max_broadcast_rows=200_000).select("doc", "text", "numbers")
    lines = _with_runs(_lines(texts).filter(F.array_contains("numbers", F.col("line_no"))).drop("numbers"))
    lines = stored(lines.select("key", F.struct("doc", "line_no").alias("at"), _sketch(F.col("runs")).alias("bits"), "runs"), "runs")
    facts = entries.join(lines.drop("runs"), "key").select("run", F.struct("at", "key", "n", "place", "bits").alias("b"))
    n, m = F.col("a.n"), F.col("b.n")
    differing = reduce(add, (F.bit_count(F.col("a.bits")[k].bitwiseXOR(F.col("b.bits")[k])) for k in range(_SKETCH_LONGS)))
    possible = (
        (F.col("a.at") < F.col("b.at"))
        & (F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT)
        & (F.least(n - F.col("a.place"), m - F.col("b.place")) * (100 + PERCENT) >= (n + m) * PERCENT)
        & (differing * (100 + PERCENT) <= (n + m) * (100 - PERCENT))
    )
    shared = F.size(F.array_intersect("a_runs", "b_runs"))
    alike = shared * (100 + PERCENT) >= (F.size("a_runs") + F.size("b_runs")) * PERCENT

    # Most lines that match any match the first line with the same run, or the one just before them.
    before = Window.partitionBy("run").orderBy("b.at")
    near = facts.select("b", F.first("b").over(before).alias("first"), F.lag("b").over(before).alias("last"))
    near = near.select("b", F.explode(F.array("first", "last")).alias("a"))
    near = stored(near.filter(possible).select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct(), "near-lines")
    left, right = (
        join_lookup(lines.select(F.col("key").alias(side), F.col("runs").alias(f"{side}_runs")), near, side, max_broadcast_rows=1_000_000)
        for side in ("a", "b")
    )
    found = stored(left.join(right, ["a", "b"]).filter(alike).select(F.col("b").alias("key")).distinct(), "near-matches")

    # The others are compared with every earlier line, but only where the short facts leave a match possible.
    others = join_lookup(facts.withColumn("key", F.col("b.key")), found, "key", "left_anti", max_broadcast_rows=1_000_000).select("run", "b")
    earlier = facts.select(F.col("run").alias("same_run"), F.col("b").alias("a"))
    same_run = F.col("run") == F.col("same_run")
    others = stored(others.join(earlier, same_run & possible, "left_semi"), "other-lines")
    runs = join_lookup(earlier, others.select(F.col("run").alias("same_run")).distinct(), "same_run", "left_semi", max_broadcast_rows=1_000_000)
    left = runs.join(lines.select(F.col("key").alias("a_key"), F.col("runs").alias("a_runs")), F.col("a.key") == F.col("a_key"))
    right = others.join(lines.select(F.col("key").alias("b_key"), F.col("runs").alias("b_runs")), F.col("b.key") == F.col("b_key"))
    matched = right.join(left, same_run & possible & alike, "left_semi").select(F.col("b_key").alias("key"))
    return found.union(matched).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc, line_no)`` of every line of ``docs(doc, text)`` that matches an earlier one.

    Earlier means a smaller document id, or a smaller line number in the same document.
    Words are what white space separates, and single characters in scripts that write no
    spaces. Lines match if they are equal but for case and white space, or if their sets of
    runs of five words have a Jaccard similarity of at least 0.8. A line of fewer than five
    words counts as one run. Blank lines never match.
    """
    docs = docs.filter("doc is not null")
    keyed = stored(_keyed_lines(docs), "line-keys")
    firsts = keyed.groupBy("key").agg(F.min(F.struct("doc", "line_no")).alias("first"), F.count("*").alias("times"))
    firsts = stored(firsts, "first-lines")
    similar = stored(_similar(docs, keyed, firsts), "similar-lines")
    marked = firsts.join(similar.withColumn("similar", F.lit(True)), "key", "left").filter("times > 1 or similar")
    return (
        keyed.join(marked, "key")
        .filter(F.col("similar").isNotNull() | (F.struct("doc", "line_no") != F.col("first")))
        .select("doc", "line_no")
    )


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove from each document the lines that match an earlier line of the table.

    See :func:`repeated_lines` for what matches. All columns stay as they are but the
    text, which keeps its other lines unchanged. A document goes if every line that had
    words was removed. Documents without text or id stay unchanged. An id names one
    document: rows that repeat an id are edited alike.
    """
    plain = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    removed = repeated_lines(plain).groupBy("doc").agg(F.collect_set("line_no").alias("removed"))
    removed = removed.select(F.col("doc").alias(id_column), F.struct("removed").alias("__removed"))
    joined = docs.join(removed, id_column, "left")

    def without_removed(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__removed.removed"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # The text is split once, as the only element of an array; the later filter cannot repeat this below the explode.
    text = F.get(F.transform(F.array(F.split(F.col(text_column), "\n")), without_removed), 0)
    edited = F.when(F.col("__removed").isNull(), F.col(text_column)).otherwise(text)
    result = joined.withColumn("__text", F.explode(F.array(edited))).filter(F.col("__removed").isNull() | F.col("__text").rlike(r"\S"))
    return result.withColumn(text_column, F.col("__text")).select(docs.columns)


def deduplicated_lines(spark, sf_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
