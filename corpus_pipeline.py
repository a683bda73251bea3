"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before it kept
and returns the documents it keeps, with their columns. The last stage returns where
each document lies among the training sequences instead.
"""

from workforce.llm.decontamination import drop_contaminated
from workforce.llm.line_dedup import drop_repeated_lines
from workforce.llm.ngram_join import drop_near_duplicates
from workforce.llm.packing import sequence_layout
from workforce.llm.storage import stored
from workforce.llm.toxicity import drop_toxic


def without_toxic(spark, docs, sf_dir):
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_repeated_lines(spark, docs, sf_dir):
    return drop_repeated_lines(docs)


def without_near_duplicates(spark, docs, sf_dir):
    return drop_near_duplicates(docs)


def without_benchmark_passages(spark, docs, sf_dir):
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark, docs, sf_dir):
    return sequence_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("best-fit packing", packed),
]


def run(spark, sf_dir):
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
