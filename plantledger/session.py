"""Session construction and the shared work folder used to cut lineage.

Jobs that materialise intermediate tables (stage outputs, training sets, exported
files) write them under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder is shared storage; only a session without one (a laptop or a
test) gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Parquet options for tables whose rows hold megabytes each. Writers keep one row group in memory and
#: readers up to 4,096 rows of it, so the groups are small and their size is checked after every few rows.
WIDE_ROWS = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "1",
             "parquet.page.size.row.check.max": "4"}


def build_session(master: str = "local[*]", app_name: str = "plantledger",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a session on one machine gets a private one if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="plantledger-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/plantledger/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, spark: SparkSession, name: str, path: str | None = None, **options: str):
    """Write ``df`` as Parquet to ``path``, or to a new folder under the work folder, and read it back.

    ``options`` go to the Parquet writer.

    This cuts the lineage of long iterative plans (model fitting, grid searches), so a
    lost executor recomputes from the written table rather than from the raw sources.
    """
    path = path or work_path(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)
