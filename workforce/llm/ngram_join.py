"""Documents whose word n-grams overlap: a similarity join on parity sketches.

A document's n-gram set is dealt by hash into lanes, and each lane holds the XOR
of the hashes dealt to it. An n-gram that only one of two documents has changes
one lane, so the number of lanes in which they differ is at most the size of the
symmetric difference. Two documents similar enough to link differ in fewer n-grams
than there are lanes: some lane is equal, and an equality join on lanes finds them.
The same bound holds for the short bit sketches that sort out pairs before the
n-gram sets themselves are compared.
"""

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.components import connected_components
from workforce.llm.storage import stored
from workforce.llm.words import mix, shingle_set, small_batches, word_hashes
from workforce.operators.joins import join_lookup

# Documents are compared within bands of set size; each band's upper end is this multiple of the last.
_BAND = 1.5
# From this many lanes on, their number is set so that a linked pair is expected to
# agree in at least _AGREEING of them; none agreeing then has odds below one in a million.
_EXACT_LANES = 64
_AGREEING = 14
_SKETCH_LONGS = 8

_PROFILE = "id long, n_shingles long, set_id long, lanes array<long>, order array<long>, sketch array<long>"


def lane_count(largest: int, percent: int) -> int:
    """Lanes for sets of up to ``largest`` n-grams; 0 if only equal sets can be similar enough."""
    differing = 2 * largest * (100 - percent) // (100 + percent)
    if not differing:
        return 0
    lanes = min(differing + 2, _EXACT_LANES)
    while lanes < differing + 2 and lanes * np.exp(-differing / lanes) < _AGREEING:
        lanes += 1
    return lanes


def _bands(size: int, percent: int) -> range:
    """The bands in which a set of this size can meet one at least as large."""
    band = lambda n: int(np.ceil(np.log(n) / np.log(_BAND) - 1e-9))
    return range(band(size), band(size * 100 / percent) + 1)


def _lane_keys(shingles: np.ndarray, band: int, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of a set's lanes in one band, and a sort value that brings close relatives together.

    A lane of fewer than two n-grams says little and is no key of its own. Where lanes
    are few it still counts together with a second one, as two lanes at least agree.
    """
    lane = ((shingles >> np.uint64(20)) % np.uint64(lanes)).astype(np.int64)
    by_lane = np.argsort(lane, kind="stable")
    held = np.bincount(lane, minlength=lanes)
    values = np.zeros(lanes, np.uint64)
    first = np.append(0, held.cumsum()[:-1])[held > 0]
    values[held > 0] = np.bitwise_xor.reduceat(mix(shingles)[by_lane], first)
    values = mix(values + np.uint64(band << 32) + np.arange(lanes, dtype=np.uint64))
    keys = values[held > 1]
    # The leading bytes of the eight lanes that follow: neighbours in this order agree in most of them.
    order = np.concatenate((keys[1:], keys[:1])) >> np.uint64(56)
    for k in (1, 2, 4):
        order = (order << np.uint64(8 * k)) | np.concatenate((order[k:], order[:k]))
    if lanes <= _EXACT_LANES:
        thin = values[held < 2]
        i, j = np.triu_indices(len(thin), 1)
        keys = np.append(keys, mix(thin[i] * np.uint64(3) + thin[j]))
        order = np.append(order, np.zeros(len(i), np.uint64))
    return keys, order


def _profiles(words: int, percent: int):
    counts: dict[int, int] = {}

    def lanes_of(band: int) -> int:
        if band not in counts:
            counts[band] = lane_count(int(_BAND**band + 1e-9), percent)
        return counts[band]

    def profile(batches):
        for batch in small_batches(batches, 1):
            hashes, first = word_hashes(batch.column(1))
            rows = []
            for k in range(batch.num_rows):
                shingles = shingle_set(hashes[first[k] : first[k + 1]], words)
                parts = [_lane_keys(shingles, b, lanes_of(b)) for b in _bands(len(shingles), percent) if lanes_of(b)] if len(shingles) else []
                keys, order = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (shingles[:0], shingles[:0])
                bits = np.bincount((shingles >> np.uint64(7)).astype(np.int64) % (64 * _SKETCH_LONGS), minlength=64 * _SKETCH_LONGS)
                rows.append((len(shingles), mix(shingles).sum(dtype=np.uint64), keys, order, np.packbits(bits & 1)))
            longs = lambda x: pa.array(x.view(np.int64))
            lists = lambda x: pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, x)]), pa.int32()), longs(np.concatenate([*x, np.zeros(0, np.uint64)]))
            )
            sizes, ids, keys, order, sketches = zip(*rows, strict=True) if rows else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), longs(np.array(ids, np.uint64)), lists(keys), lists(order), lists([s.view(np.uint64) for s in sketches])],
                names=["id", "n_shingles", "set_id", "lanes", "order", "sketch"],
            )

    return profile


def _neighbours(batches):
    """Rows of sorted lanes whose lane is also that of the row before or after.

    A partition's first and last rows always stay, as their lane may go on in the next partition.
    """
    held = None  # the last row so far, and whether it shares its lane with the one before
    for batch in batches:
        lane, order, member = (batch.column(c).to_numpy() for c in range(3))
        if not len(lane):
            continue
        keep = np.ones(1, bool)
        if held:
            lane, order, member = (np.append(x, y) for x, y in zip(held, (lane, order, member)))
            keep[0] = held[3]
        same = lane[1:] == lane[:-1]
        keep = np.append(keep, same)
        keep[:-1] |= same
        yield _rows(["lane", "order", "set_id"], (x[:-1][keep[:-1]] for x in (lane, order, member)))
        held = lane[-1], order[-1], member[-1], keep[-1]
    if held:
        yield _rows(["lane", "order", "set_id"], (np.array([x]) for x in held[:3]))


def _borders(batches):
    """Pairs of neighbouring rows of a sorted lane that belong to different groups."""
    last = None
    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in (0, 2, 3)]
        if not len(rows[0]):
            continue
        if last:
            rows = [np.append(x, y) for x, y in zip(last, rows, strict=True)]
        lane, member, group = rows
        border = (lane[1:] == lane[:-1]) & (group[1:] != group[:-1])
        a, b = member[:-1][border], member[1:][border]
        yield _rows(["a", "b"], (np.minimum(a, b), np.maximum(a, b)))
        last = [x[-1] for x in rows]


def _rows(names: list[str], columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=names)


def _may_link(a: str, b: str, percent: int) -> tuple[Column, Column]:
    """The bits in which two sketches differ, and whether sizes and bits allow a link."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    bits = reduce(add, (F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(_SKETCH_LONGS)))
    return bits, (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (bits * (100 + percent) <= (n + m) * (100 - percent))


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs of sets whose n-grams overlap enough, compared in full."""

    def read(batches):
        for batch in small_batches(batches, 1):
            hashes, first = word_hashes(batch.column(1))
            found = [shingle_set(hashes[first[k] : first[k + 1]], words) for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in found], pa.binary())], names=["set_id", "shingles"])

    def compare(batches):
        for batch in batches:
            ok = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                ok.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(ok, pa.bool_()))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = stored(needed.join(sets.select("set_id", "id"), "set_id"), "wanted")
    texts = join_lookup(docs, wanted, "id", max_broadcast_rows=1_000_000).select("set_id", "text").mapInArrow(read, "set_id long, shingles binary")
    texts = stored(texts, "shingles")
    both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    return both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def ngram_components(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group the documents that share most of their word n-grams.

    Two documents link if their sets of distinct n-grams of ``words`` words have a
    Jaccard similarity of at least ``percent`` / 100. Words are separated by ASCII
    white space and ``A-Z`` count in lower case. Returns, for each row of ``docs``,
    ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id``, the
    smallest id that links lead to. A text of fewer words is one n-gram. A null
    or empty text has none and links with nothing; its component is its own id, also
    for repeated rows. A null id gives a null component unless links lead to an id.
    Other columns of ``docs`` are ignored.

    Equal sets become one node first, so copies cost no pairs. The rest of a group grows in
    rounds: each set is compared with its closest neighbour of another component among those
    sorted next to it in some lane, until no comparison links any more. What is then left in
    different components but shares a lane, and whose sketches allow a link, is compared in full.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    profiles = stored(docs.mapInArrow(_profiles(words, percent), _PROFILE), "profiles")
    keyed = profiles.filter("id is not null and n_shingles > 0")
    sets = stored(
        keyed.groupBy("set_id").agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "lanes", "order", "sketch"))), "sets"
    )
    sketches = sets.select("set_id", F.struct("n_shingles", "sketch").alias("s"))
    lanes = sets.select("set_id", F.inline(F.arrays_zip("lanes", "order"))).select(F.col("lanes").alias("lane"), "order", "set_id")
    sort = ["lane", "order", "set_id"]
    shared = stored(lanes.repartitionByRange(*sort).sortWithinPartitions(*sort).mapInArrow(_neighbours, "lane long, order long, set_id long"), "lanes")
    bits, may = _may_link("x", "y", percent)

    def in_mixed_lanes(grouped: DataFrame) -> DataFrame:
        """Rows of lanes where sets of different groups meet."""
        placed = shared.join(grouped, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
        mixed = placed.groupBy("lane").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("lane")
        return stored(placed.join(mixed, "lane", "left_semi").select(*sort, "group"), "mixed")

    grouped = docs.sparkSession.createDataFrame([], "set_id long, group long")
    links = tried = docs.sparkSession.createDataFrame([], "a long, b long")
    while True:
        placed = in_mixed_lanes(grouped)
        pairs = placed.repartitionByRange(*sort).sortWithinPartitions(*sort).mapInArrow(_borders, "a long, b long").distinct()
        pairs = pairs.join(tried, ["a", "b"], "left_anti").join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
        ends = pairs.filter(may).select(F.explode(F.array("a", "b")).alias("set_id"), F.struct(bits.alias("bits"), "a", "b").alias("pair"))
        closest = stored(ends.groupBy("set_id").agg(F.min("pair").alias("pair")).select("pair.a", "pair.b").distinct(), "pairs")
        found = stored(_verified(closest, sets, docs, words, percent), "verified")
        if found.isEmpty():
            break
        links, tried = links.unionByName(found), tried.unionByName(closest)
        grouped = stored(connected_components(links).toDF("set_id", "group"), "groups")

    placed = placed.drop("order").join(sketches, "set_id")
    left, right = placed.toDF("a", "lane", "ga", "x"), placed.toDF("b", "lane", "gb", "y")
    across = left.join(right, (left["lane"] == right["lane"]) & (F.col("ga") < F.col("gb")) & may).select("a", "b").distinct()
    links = links.unionByName(_verified(stored(across, "pairs"), sets, docs, words, percent))

    found = connected_components(links).toDF("set_id", "group")
    members = keyed.select("set_id", "id").join(found, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    smallest = members.groupBy("group").agg(F.min("id").alias("component_id"))
    of_set = sets.select("set_id").join(found, "set_id", "left").withColumn("group", F.coalesce("group", "set_id")).join(smallest, "group")
    return (
        profiles.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
        .join(of_set.select("set_id", "component_id"), "set_id", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Documents without text or id stay, as do all rows that repeat a kept id.
    """
    found = ngram_components(docs, words, percent, id_column, text_column)
    dropped = found.filter("doc_id <> component_id").select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(dropped, id_column, "left_anti")


def document_groups(spark, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return ngram_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, percent=85)
