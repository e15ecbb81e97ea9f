"""Session settings and shared scratch locations.

Jobs that write files (sinks, stream checkpoints, lineage cuts) put them
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder
is shared storage on a cluster, so every executor and a restarted driver
see the same files.  The library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job over the behaviour tables expects.  AQE re-plans joins and
# coalesces small shuffle partitions at run time and splits skewed join
# partitions; UTC keeps formatted times independent of the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "eventide",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    ``SparkContext.setCheckpointDir`` records it on the context; a cluster
    usually sets it through the ``spark.checkpoint.dir`` property.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root and sc.getCheckpointDir():
        # Spark works in a subfolder of its own for each session; what is to be found
        # again after a restart lies beside it.
        root = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not root:
        # Without a checkpoint folder, fall back to the catalog's warehouse
        # folder, which a cluster also places on shared storage.
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:"):
            root = root[len("file:"):]
        root = root.rstrip("/") + "/_eventide_work"
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder below the checkpoint root for one job's files.

    ``fresh`` gives a new, unique folder per call, so a rerun never reads
    or removes another run's files.  ``fresh=False`` returns a stable
    folder, used where a job must find its own earlier state (stream
    checkpoints, appended tables).
    """
    base = f"{checkpoint_root(spark)}/eventide/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def stable_work_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A folder fixed per job and input, for state a rerun must find again."""
    import hashlib
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_dir(spark, f"{job}/{tag}", fresh=False)


def time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")
