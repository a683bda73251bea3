"""Where jobs put the folders they create.

Jobs that write results, collections or checkpoints need a folder every
executor can reach. It comes from ``spark.checkpoint.dir``, which a cluster
points at shared storage. Only a local session without that setting gets a
fresh temporary folder of its own.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session that names none is given a new temporary folder, which is
    also set as its checkpoint folder. A cluster session without the setting
    is an error, because a machine-local folder is not visible to executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage") from None
        return configured.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "job outputs and checkpoints are visible to every executor"
        )
    root = tempfile.mkdtemp(prefix="workforce-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path under the work root that no earlier run has used."""
    return f"{work_root(spark)}/workforce/{purpose}-{uuid.uuid4().hex}"
