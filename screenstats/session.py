"""Where jobs keep the tables they write between steps.

Jobs that must write intermediate or output tables put them below the shared
folder the cluster names in ``spark.checkpoint.dir`` (the same folder
``DataFrame.checkpoint`` uses), so every executor sees them and they survive
the loss of any executor.  Only a local session may fall back to a fresh
temporary folder, which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs write their intermediate tables there"
        )
    local = tempfile.mkdtemp(prefix="screenstats-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class IterationStore:
    """Materialises the state of an iterative job, one Parquet table per step.

    Each step is written below a folder this store creates in the shared
    folder and read back, which cuts the plan (and its accumulated
    constraints) so it stays small however many steps run, and a lost
    executor costs only the current step.  Tables of superseded steps, which
    this store wrote itself, are removed as soon as a newer one exists, and
    others when the job says what it still needs.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = run_dir(spark, label)
        self.step = 0
        self.live: dict[str, str] = {}

    def save(self, df, name: str = "state"):
        """Write ``df`` as the new version of ``name`` and return it read back."""
        self.step += 1
        path = f"{self.root}/{name}-{self.step:05d}"
        df.write.mode("overwrite").parquet(path)
        previous = self.live.get(name)
        self.live[name] = path
        if previous:
            _delete(self.spark, previous)
        return self.spark.read.parquet(path)

    def keep(self, *names: str) -> None:
        """Remove every table of this store but those named, once no result reads them any more."""
        for name in self.live.keys() - set(names):
            _delete(self.spark, self.live.pop(name))


def cut_lineage(df, label: str = "step"):
    """Materialise ``df`` once as a Parquet table in the shared folder and
    return it read back (a fresh plan)."""
    path = run_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
