"""Packing tokenised documents into training sequences of a fixed length."""

import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import stored
from workforce.llm.tokens import word_tokenizer
from workforce.llm.words import small_batches
from workforce.operators.joins import join_lookup

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 1
CAPACITY = 4096
OPEN_BINS = 1024
# Sequences left open are packed once more, about this many to a task.
_BINS_PER_TASK = 50_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every document, closed by an end-of-text id and cut only where longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the
    piece), ``length`` and ``ids`` (unsigned 32-bit little-endian). A null text is an
    empty one: a single end-of-text id.
    """

    def encode(batches):
        encoder = word_tokenizer(tokenizer)
        for batch in small_batches(batches, 1):
            rows = []
            for doc, ids in zip(batch.column(0), encoder.ids(batch.column(1)), strict=True):
                ids = ids.astype("<u4").tobytes() + END_OF_TEXT.to_bytes(4, "little")
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc.as_py(), start // (4 * capacity), start // 4, len(part) // 4, part))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "piece", "start", "length", "ids"])

    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(encode, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


class OpenBins:
    """Best fit among a fixed number of open bins.

    Bit ``f`` of an integer says whether some open bin has ``f`` free places, so the
    tightest fit is the lowest bit at or above an item's length. When too many bins
    are open, the fullest is closed.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most, self.open, self.bins = capacity, most, 0, 0
        self.free_bits = 0
        self.by_free: dict[int, list[int]] = {}

    def put(self, length: int) -> tuple[int, int]:
        """The bin an item goes to, and its place there."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(free)
        else:
            free, chosen, self.bins = self.capacity, self.bins, self.bins + 1
        if free > length:
            self.by_free.setdefault(free - length, []).append(chosen)
            self.free_bits |= 1 << (free - length)
            self.open += 1
            if self.open > self.most:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
        return chosen, self.capacity - free

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        chosen = bins.pop()
        if not bins:
            self.free_bits &= ~(1 << free)
        self.open -= 1
        return chosen


def _best_fit(items: DataFrame, capacity: int, open_bins: int) -> DataFrame:
    """Pack the ``length`` of each row within its partition; adds ``bin`` and ``place``."""

    def pack(batches):
        bins, task = OpenBins(capacity, open_bins), None
        for batch in batches:
            if task is None and batch.num_rows:
                task = batch.column("task")[0].as_py() << 33
            put = [bins.put(n) for n in batch.column("length").to_pylist()]
            columns = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != "task"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([task + b for b, _ in put], pa.int64()), pa.array([p for _, p in put], pa.int64())],
                names=[*(n for n in batch.schema.names if n != "task"), "bin", "place"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema) + ", bin long, place long"
    return items.withColumn("task", F.spark_partition_id().cast("long")).mapInArrow(pack, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, open_bins: int = OPEN_BINS) -> DataFrame:
    """Put pieces of at most ``capacity`` tokens into as few sequences as best fit finds.

    Adds ``sequence_id`` and ``offset``, the piece's place in its sequence, without
    gaps. Each task packs its own pieces with a fixed number of open bins. Sequences
    that stay partly free are then packed once more as wholes, so that many small
    tasks do not leave many half-empty sequences.
    """
    packed = stored(_best_fit(pieces, capacity, open_bins), "packed")
    loose = stored(packed.groupBy("bin").agg(F.sum("length").alias("length")).filter(F.col("length") < capacity), "loose")
    count = loose.count()
    moved = _best_fit(loose.withColumnRenamed("bin", "from").repartition(1 + count // _BINS_PER_TASK), capacity, open_bins)
    moved = stored(moved.select(F.col("from").alias("bin"), F.col("bin").alias("to"), F.col("place").alias("base")), "moved")
    # Sequences that stay as they are get even numbers, merged ones odd numbers.
    sequence = F.coalesce(F.col("to") * 2 + 1, F.col("bin") * 2)
    return join_lookup(packed, moved, "bin", "left", rows_at_most=count).select(
        *pieces.columns, sequence.alias("sequence_id"), (F.col("place") + F.coalesce("base", F.lit(0))).alias("offset")
    )


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of whole training sequences: ``sequence_id``, ``length`` and ``ids`` (unsigned 32-bit little-endian)."""
    pieces = pack_pieces(token_pieces(docs, tokenizer, capacity), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def sequence_layout(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies among the training sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces)


def document_packing(spark, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return sequence_layout(spark.read.parquet(f"{sf_dir}/documents.parquet"))
