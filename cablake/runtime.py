"""Session-level helpers: reading named tables, size-checked broadcasts, and
the shared folders a job writes to.

Nothing here changes session settings except the checkpoint folder, and that
only when the cluster names none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.  The zone
# lookup has a few hundred rows; anything beyond this bound is joined by a
# shuffle instead, so a mistaken input can never blow up executor memory.
BROADCAST_MAX_ROWS = 200_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only after proving it holds at most
    ``max_rows`` rows; a larger frame is left to a shuffle join.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for a
    dimension and bounded for anything else.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses the folder the cluster names (``spark.checkpoint.dir`` or one already
    set on the context).  Only when none is named does it set one below the
    warehouse folder, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None)
    target = named or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_work_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh, unique folder for one run of ``job`` below ``root`` (by default
    the warehouse folder).  Each run gets its own, so no run removes another's
    files."""
    base = (root or f"{warehouse_dir(spark)}/cablake_runs").rstrip("/")
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table name."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder below the
    session's checkpoint folder (shared storage on a cluster) and return it
    read back.  This cuts the lineage like ``checkpoint()``, but stores
    compressed columns written by the vectorised Parquet writer, which is far
    cheaper for wide rows than serialising them."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/cablake-{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
