"""Lineage cutting and shared work folders.

Iterative jobs cut their lineage by writing intermediate results as Parquet
tables in the session's checkpoint folder and reading them back; such a table
survives the loss of an executor.  (Spark's own eager ``Dataset.checkpoint``
computes its input twice unless it is also cached; a written table is
computed once.)  The folder comes from the session (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``); the library never invents one, because
a machine-local folder would not be visible to the rest of a cluster.

At scale an intermediate table can be a full copy of a series.  Jobs that
commit their result elsewhere (a table version, a CSV output) run each step
inside ``scratch_tables``, which removes the tables ``checkpoint`` wrote in
that step once the step ends; the library never removes anything else.
"""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager
from typing import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or a clear error when none is set."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint folder is set: configure spark.checkpoint.dir to a folder shared by the cluster"
        )
    return path


# Open ``scratch_tables`` blocks of each driver thread, innermost last; each
# holds the table folders written inside it.  Per thread, so jobs submitted
# from several threads never remove each other's tables.
_local = threading.local()


def _blocks() -> list[list[str]]:
    if not hasattr(_local, "blocks"):
        _local.blocks = []
    return _local.blocks


def checkpoint(df: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``df`` as a table in the checkpoint folder and return it read back, lineage cut.

    Inside a ``scratch_tables`` block the table is removed when the block ends,
    unless ``keep`` is set (for a result that outlives the block).
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/ridgeline-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    blocks = _blocks()
    if blocks and not keep:
        blocks[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_by_key(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """As ``checkpoint``, with the rows dealt to ``buckets`` by a hash of ``keys``.

    Windows, aggregations and joins on these keys read the table without a
    shuffle.  Rows should already be partitioned by the keys, so that each task
    writes few files, and no key should hold more rows than one task can take.
    Only the session's catalog can tell Spark how a table is dealt, so the table
    is entered there while it is opened; its entry goes at once, its files stay.
    """
    spark = df.sparkSession
    name = f"ridgeline_{uuid.uuid4().hex}"
    path = f"{checkpoint_dir(spark).rstrip('/')}/ridgeline-tables/{name}"
    df.write.bucketBy(buckets, *keys).option("path", path).format("parquet").saveAsTable(name)
    if _blocks():
        _blocks()[-1].append(path)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables ``checkpoint`` writes inside the block when it ends.

    Use it around a step whose result has been written elsewhere by the end of
    the block: DataFrames read from the removed tables must not be used after.
    """
    written: list[str] = []
    blocks = _blocks()
    blocks.append(written)
    try:
        yield
    finally:
        blocks.pop()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in written:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for tables a job keeps between steps."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ridgeline-work/{name}-{uuid.uuid4().hex}"


def written(spark: SparkSession, make: Callable[[], DataFrame], name: str, output: str | None = None) -> DataFrame:
    """Write the table that ``make`` builds, remove the intermediate tables it took, and return the table read back.

    It goes to the new folder ``output``, or to a fresh work folder called after ``name``.
    """
    path = output or work_dir(spark, name)
    with scratch_tables(spark):
        table = make()
        table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
