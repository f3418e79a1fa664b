"""Session-level helpers: shared work folder, lineage cuts and size-checked collection."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Control lists (allow-lists, touched series, partition specs) are pulled to
# the Spark driver only below this many rows; larger inputs take a join path.
SMALL_LIST_LIMIT = 10_000


def work_root(spark: SparkSession) -> str:
    """Shared folder for stores, staging tables and checkpoints.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``), read from
    the session.  Only a local-mode session without one gets a fresh folder of
    its own, because on a cluster a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="quoteloom-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_path(spark: SparkSession, prefix: str) -> str:
    """A fresh, unused path under the shared work folder."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


#: Tasks for each core that list the folders of a table.
_LISTINGS_PER_CORE = 4
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_folders_in_few_tasks(spark: SparkSession) -> None:
    """Have Spark list a table's folders in a few tasks for each core, unless the session sets a number.

    By default it starts a task for every folder, up to 10,000.  For a table of many
    small partitions that takes longer than to read them.
    """
    if spark.conf.get(_LISTING_TASKS) == "10000":
        spark.conf.set(_LISTING_TASKS, str(_LISTINGS_PER_CORE * spark.sparkContext.defaultParallelism))


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Needed before a table that ``df`` reads from is rewritten, and before a
    write makes a lazy anti-join against that table evaluate differently.
    A reliable checkpoint survives the loss of executors.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_values(df: DataFrame, column: str, limit: int = SMALL_LIST_LIMIT) -> list | None:
    """Distinct values of ``column`` when there are at most ``limit`` of them, else None."""
    rows = df.select(column).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return [r[0] for r in rows]


def is_member(df: DataFrame, column: str, allowed, allowed_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[column]`` equals some allowed value exactly.

    ``allowed`` is a list of values or a DataFrame holding them in
    ``allowed_col``.  A small allow-list becomes an ``IN`` set evaluated
    inside generated code; a large one is joined instead.  Null never matches.
    """
    if isinstance(allowed, (list, tuple, set, frozenset)):
        values = [v for v in allowed if v is not None]
    else:
        values = small_values(allowed.where(F.col(allowed_col).isNotNull()), allowed_col)
    if values is not None:
        return df.withColumn(flag, F.coalesce(F.col(column).isin(values), F.lit(False)))
    codes = allowed.select(F.col(allowed_col).alias(f"_{flag}_code")).distinct()
    joined = df.join(codes, F.col(column) == F.col(f"_{flag}_code"), "left")
    return joined.withColumn(flag, F.col(f"_{flag}_code").isNotNull()).drop(f"_{flag}_code")


def bounded_broadcast(df: DataFrame, limit: int = SMALL_LIST_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``limit`` rows."""
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
