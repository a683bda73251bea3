"""Landing raw files in an input area, each under its own name, once.

The lines of each file are shuffled to one task by file name, sorted by line
number and streamed to storage batch by batch, one write per run of a file's
lines in a batch, so no file is held in memory whole. A file is first written under a hidden temporary name and then moved to
its final name only if that name is still free; a retried task therefore never
leaves a partial file behind and never replaces a staged one. Hidden names are
ignored by Spark's file sources, so a stream reading the area never sees a
half-written file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.operators.joins import join_lookup
from workforce.sinks.documents import append_documents, read_collection
from workforce.storage import arrow_path
from workforce.workspace import new_work_dir

STAGED_SCHEMA = "file_name STRING, target STRING, staged BOOLEAN, lines BIGINT"
# Up to so many files, their names go into the filter of the scan, which then skips other files' lines.
MOST_NAMES_IN_FILTER = 1_000


def target_name(file_name: str) -> str:
    """The relative path a landed file takes in the target area."""
    return file_name.lstrip("/")


def _stage_partition(target_root: str):
    """The per-partition writer; it refers only to the standard library, pandas and pyarrow."""

    def write(batches):
        import os
        import uuid

        import numpy as np
        import pandas as pd
        from pyarrow import fs as pafs

        if "://" in target_root:
            filesystem, root = pafs.FileSystem.from_uri(target_root)
        else:
            filesystem, root = pafs.LocalFileSystem(), target_root
        columns = ["file_name", "target", "staged", "lines"]
        missing = pafs.FileType.NotFound
        state = {"file": None, "final": None, "temp": None, "stream": None, "lines": 0, "arrived": None}
        done = []

        def finish():
            if state["file"] is None:
                return
            staged = False
            if state["stream"] is not None:
                state["stream"].close()
                if state["arrived"] is not None:
                    os.utime(state["temp"], (state["arrived"],) * 2)
                if filesystem.get_file_info(state["final"]).type == missing:
                    filesystem.move(state["temp"], state["final"])
                    staged = True
                else:
                    filesystem.delete_file(state["temp"])
            done.append((state["file"], state["final"], staged, state["lines"]))

        def start(file_name, arrived):
            final = f"{root}/{file_name.lstrip('/')}"
            parent, base = final.rsplit("/", 1)
            arrived = None if np.isnan(arrived) else arrived
            state.update(file=file_name, final=final, temp=None, stream=None, lines=0, arrived=arrived)
            if filesystem.get_file_info(final).type == missing:
                filesystem.create_dir(parent, recursive=True)
                state["temp"] = f"{parent}/.{base}.{uuid.uuid4().hex}.tmp"
                state["stream"] = filesystem.open_output_stream(state["temp"])

        for batch in batches:
            names = batch["file_name"].to_numpy()
            if len(names) == 0:
                continue
            # Rows arrive sorted by file, so each file is one run of rows.
            cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if names[begin] != state["file"]:
                    finish()
                    # A file's first row is its marker, which knows when it arrived.
                    start(names[begin], batch["arrived"].iloc[begin])
                chunk = batch["line"].iloc[begin:end].dropna()
                state["lines"] += len(chunk)
                if state["stream"] is not None and len(chunk):
                    state["stream"].write(("\n".join(chunk) + "\n").encode("utf-8"))
            if done:
                yield pd.DataFrame(done, columns=columns)
                done.clear()
        finish()
        if done:
            yield pd.DataFrame(done, columns=columns)

    return write


def stage_files(files: DataFrame, lines: DataFrame, target_root: str) -> DataFrame:
    """Copy each file's lines to ``target_root/<its path>`` unless that name exists.

    ``files`` lists the files to stage (``file_name``); ``lines`` holds their
    text (``file_name``, ``line_no``, ``line``). A file without lines is staged
    as an empty file. Returns one row per file: its target, whether it was
    copied now, and its line count. Nothing happens until the result is
    evaluated; evaluate it once.

    With a column ``arrived_at`` in ``files``, copies get that time as their modification
    time. File streams take files in the order of that time, so they see them as they once
    arrived. Only local and mounted file systems let a writer set it; elsewhere it is an error.
    """
    root = arrow_path(target_root)
    arrived = F.lit(None).cast("double")
    if "arrived_at" in files.columns:
        if "://" in root and not root.startswith("file://"):
            raise ValueError(f"modification times cannot be set under {target_root}")
        arrived = F.unix_micros("arrived_at") / 1e6
    markers = files.select(
        "file_name", F.lit(0).cast("long").alias("line_no"), F.lit(None).cast("string").alias("line"), arrived.alias("arrived")
    )
    content = join_lookup(lines.select("file_name", "line_no", "line"), files.select("file_name"), "file_name", "left_semi")
    rows = markers.unionByName(content, allowMissingColumns=True)
    ordered = rows.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    return ordered.mapInPandas(_stage_partition(root), STAGED_SCHEMA)


def _present(target_root: str):
    """Keep the files whose target exists."""

    def keep(batches):
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(target_root) if "://" in target_root else (pafs.LocalFileSystem(), target_root)
        for batch in batches:
            found = filesystem.get_file_info([f"{root}/{name.lstrip('/')}" for name in batch["file_name"]])
            yield batch[[info.type != pafs.FileType.NotFound for info in found]]

    return keep


def stage_once(files: DataFrame, lines: DataFrame, target_root: str, manifest: str | None = None) -> DataFrame:
    """Stage the files that the target area lacks; returns ``file_name`` and ``lines`` of every file.

    The area keeps a manifest of what was staged, by default in its hidden folder
    ``_manifest``. Files that are in it and still in place are settled without reading any of
    their lines, so a rerun costs one look at the catalogue.
    """
    spark, manifest = files.sparkSession, manifest or f"{target_root}/_manifest"
    names = files.select("file_name").distinct()
    known = read_collection(spark, manifest, STAGED_SCHEMA).select("file_name")
    in_place = names.join(known, "file_name", "left_semi").mapInPandas(_present(arrow_path(target_root)), "file_name STRING")
    # Stored, because copying changes what is in place.
    missing_list = new_work_dir(spark, "to-stage")
    names.join(in_place, "file_name", "left_anti").write.parquet(missing_list)
    missing = spark.read.schema("file_name STRING").parquet(missing_list)
    few = [row.file_name for row in missing.limit(MOST_NAMES_IN_FILTER + 1).collect()]
    if few:
        if len(few) <= MOST_NAMES_IN_FILTER:
            lines = lines.where(F.col("file_name").isin(few))
        append_documents(stage_files(files.join(missing, "file_name", "left_semi"), lines, target_root), manifest)
    counted = read_collection(spark, manifest, STAGED_SCHEMA).groupBy("file_name").agg(F.max("lines").alias("lines"))
    return names.join(counted, "file_name")
