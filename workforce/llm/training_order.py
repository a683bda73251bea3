"""Token sequences written in a shuffled training order, at fixed places in binary shards.

A keyed permutation gives every sequence its slot in the training order without sorting by
random numbers or keeping a list: the same key gives the same order again. All sequences
take the same number of bytes, so slot ``n`` lies at a known place in a known shard, and
training resumes at any slot by seeking there.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.packing import END_OF_TEXT, TOKENIZER_FILE
from workforce.llm.storage import stored
from workforce.llm.tokens import word_tokenizer
from workforce.llm.words import mix, small_batches
from workforce.workspace import new_work_dir

LENGTH = 2048
SHARD_SEQUENCES = 16_384
_ROUNDS = 6


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """Where a keyed permutation of ``range(count)`` sends each index.

    A Feistel network permutes the next even power of two; values outside the range walk
    on along their cycle until they fall inside.
    """
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key * 1009 % 2**63))
    value = index.astype(np.uint64)
    outside = np.ones(len(value), bool)
    while outside.any():
        left, right = value[outside] >> shift, value[outside] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        value[outside] = (left << shift) | right
        outside = value >= count
    return value.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Documents as token ids, joined one after another and cut into sequences of ``length`` ids.

    Each document ends with an end-of-text id; a null text is that id alone. Returns ``task``
    and ``number`` (the sequence's place among its task's), ``first_doc`` (the document that
    its first id belongs to), ``n_tokens`` (fewer than ``length`` only in a task's last
    sequence, which is filled with zeros) and ``ids`` (unsigned 16-bit little-endian).
    """

    def encode(batches):
        encoder, left, owner, number = word_tokenizer(tokenizer), np.zeros(0, np.uint16), None, 0
        task = 0
        for batch in small_batches(batches, 1):
            task = batch.column(2)[0].as_py()
            ids = [np.append(x, END_OF_TEXT) for x in encoder.ids(batch.column(1))]
            if max(x.max() for x in ids) > 0xFFFF:
                raise ValueError("token ids of more than 16 bits do not fit the shards")
            ids = [x.astype("<u2") for x in ids]
            ends = len(left) + np.cumsum([len(x) for x in ids])
            joined, names = np.concatenate([left, *ids]), batch.column(0).to_pylist()
            full = len(joined) // length
            begin = np.arange(full + 1) * length
            first = np.where(begin < len(left), -1, np.searchsorted(ends, begin, "right"))
            owners = [owner if k < 0 else names[k] if k < len(names) else None for k in first]
            yield rows(task, number, owners[:full], [length] * full, joined[: full * length].reshape(full, length))
            number, left, owner = number + full, joined[full * length :], owners[full]
        if len(left):
            yield rows(task, number, [owner], [len(left)], np.append(left, np.zeros(length - len(left), "<u2"))[None])

    def rows(task, number, owners, sizes, ids):
        n = len(owners)
        return pa.RecordBatch.from_arrays(
            [pa.array([task] * n, pa.int64()), pa.array(range(number, number + n), pa.int64()), pa.array(owners, pa.int64()), pa.array(sizes, pa.int32()), pa.array([x.tobytes() for x in ids], pa.binary())],
            names=["task", "number", "first_doc", "n_tokens", "ids"],
        )

    chosen = docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().cast("long").alias("task"))
    return chosen.mapInArrow(encode, "task long, number long, first_doc long, n_tokens int, ids binary")


def write_shards(sequences: DataFrame, folder: str, key: int = 0, length: int = LENGTH, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write sequences in training order; returns ``slot``, ``shard``, ``position`` (in bytes), ``first_doc`` and ``n_tokens``.

    Shard ``k`` is the file ``shard-k.bin`` and holds slots from ``k * shard_sequences`` on. A
    shard is written under another name and then moved, so a repeated task replaces it whole.
    Without sequences the folder stays empty.
    """
    filesystem, inner = pa.fs.FileSystem.from_uri(folder)
    filesystem.create_dir(inner, recursive=True)
    counts = sequences.groupBy("task").count().orderBy("task").collect()
    total, before = 0, {}
    for row in counts:
        before[row["task"]] = total
        total += row["count"]

    # Ids cross the network compressed.
    def place(batches):
        codec = pa.Codec("zstd")
        for batch in batches:
            index = np.array([before[t] for t in batch.column(0).to_pylist()], np.int64) + batch.column(1).to_numpy()
            packed = pa.array([codec.compress(x.as_buffer(), asbytes=True) for x in batch.column(4)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(permuted(index, total, key)), *batch.columns[2:4], packed], names=["slot", "first_doc", "n_tokens", "ids"])

    def write(batches):
        filesystem, inner = pa.fs.FileSystem.from_uri(folder)
        out, current, codec = None, None, pa.Codec("zstd")

        def finish():
            out.close()
            filesystem.move(f"{inner}/{name}", f"{inner}/shard-{current:08d}.bin")

        for batch in batches:
            for shard, ids in zip(batch.column(0).to_pylist(), batch.column(4), strict=True):
                if shard != current:
                    if out:
                        finish()
                    current, name = shard, f".writing-{shard:08d}-{os.urandom(8).hex()}"
                    out = filesystem.open_output_stream(f"{inner}/{name}", compression=None)
                out.write(codec.decompress(ids.as_buffer(), length * 2))
            slot = batch.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot), batch.column(0), pa.array(slot % shard_sequences * length * 2), batch.column(2), batch.column(3)], names=["slot", "shard", "position", "first_doc", "n_tokens"]
            )
        if out:
            finish()

    placed = sequences.mapInArrow(place, "slot long, first_doc long, n_tokens int, ids binary")
    shards = max(1, -(-total // shard_sequences))
    ordered = placed.select(F.floor(F.col("slot") / shard_sequences).alias("shard"), "slot", "first_doc", "n_tokens", "ids")
    ordered = ordered.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot")
    return stored(ordered.mapInArrow(write, "slot long, shard long, position long, first_doc long, n_tokens int"), "shard-index")


def read_slots(folder: str, first: int, count: int, length: int = LENGTH, shard_sequences: int = SHARD_SEQUENCES) -> np.ndarray:
    """The ids of ``count`` sequences from slot ``first`` on, read by seeking to their place."""
    filesystem, inner = pa.fs.FileSystem.from_uri(folder)
    found = []
    for slot in range(first, first + count):
        with filesystem.open_input_file(f"{inner}/shard-{slot // shard_sequences:08d}.bin") as file:
            file.seek(slot % shard_sequences * length * 2)
            found.append(np.frombuffer(file.read(length * 2), "<u2"))
    return np.array(found)


def training_shards(spark, sf_dir: str) -> DataFrame:
    """Write all documents as shards in training order and return each sequence as read back from them."""
    folder = new_work_dir(spark, "shards")
    folder = folder if ":" in folder else f"file://{folder}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    sequences = stored(token_sequences(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer), "sequences", "zstd")
    index = write_shards(sequences, folder, shard_sequences=1024)

    def read(batches):
        for batch in batches:
            for path, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, LENGTH * 2)
                shard = int(path.rsplit("-", 1)[1].split(".")[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(ids)) + shard * 1024), pa.array([x.tobytes() for x in ids], pa.binary())], names=["slot", "ids"])

    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").load(folder)
    back = files.select("path", "content").mapInArrow(read, "slot long, ids binary").select("slot", F.crc32("ids").alias("ids_crc32"))
    return index.join(back, "slot")
