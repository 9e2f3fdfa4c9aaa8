"""Session helpers: shared working folders and small table utilities."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is used as is;
    when it is unset there, the job stops with an error rather than write to
    one machine's disk. Only a local session (``local[...]`` master, as in
    tests) falls back to a private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is unset: point it at a folder on shared storage "
                    "(it holds checkpoints and the working tables of each run)"
                )
            current = tempfile.mkdtemp(prefix="gleaner-checkpoints-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/gleaner-runs/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python code can open the path."""
    return path[len("file:"):] if path.startswith("file:") else path


def save_table(df: DataFrame, table: str, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a catalog table stored at ``path`` and return it read back.

    ``overwrite`` replaces the table whole in one write; ``append`` adds rows.
    """
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(table)
    return df.sparkSession.read.table(table)


# Largest table (estimated in bytes) that is sent whole to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def join_small(
    big: DataFrame, small: DataFrame, on, rows: int, row_bytes: int, how: str = "inner"
) -> DataFrame:
    """Join ``big`` with a table built from a known number of rows.

    The broadcast hint is given only when ``rows * row_bytes`` stays under
    ``BROADCAST_LIMIT_BYTES``; above that the join shuffles both sides (and
    adaptive execution may still broadcast once it has measured the table).
    """
    if rows * row_bytes <= BROADCAST_LIMIT_BYTES:
        small = F.broadcast(small)
    return big.join(small, on, how)


def join_groups(
    left: DataFrame, right: DataFrame, cols: Sequence[str], rows: int | None = None, row_bytes: int = 64, how: str = "inner"
) -> DataFrame:
    """Join on group columns with null as a group of its own.

    ``rows``, when known, is the size of ``right`` and decides on a broadcast as
    in ``join_small``. The group columns of ``left`` are returned.
    """
    names = [f"_group_{i}" for i in range(len(cols))]
    right = right.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(cols, names)], *[F.col(f"`{c}`") for c in right.columns if c not in cols])
    same = F.lit(True)
    for c, n in zip(cols, names):
        same = same & F.col(f"`{c}`").eqNullSafe(F.col(n))
    if rows is not None:
        return join_small(left, right, same, rows, row_bytes, how).drop(*names)
    return left.join(right, same, how).drop(*names)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers.

    Operators that run Python on executors (pandas UDFs, ``mapInPandas``)
    call this first. The package's sources are zipped once per application
    into its shared run folder and added with ``SparkContext.addPyFile``.
    When the shared folder is not a local file system, the package is
    expected to be installed on the executors already.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    folder = run_dir(spark, "package")
    if "://" in folder and not folder.startswith("file:"):
        _SHIPPED.add(key)
        return
    import zipfile

    package_root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(local_path(folder), "gleaner.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(package_root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
