"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

import os
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import jsonstrata
from jsonstrata.session import scratch_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    # Python workers on this machine find the package where this process found it.
    root = os.path.dirname(os.path.dirname(os.path.abspath(jsonstrata.__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def schema_of(df: DataFrame, added: str, without: tuple[str, ...] = ("text",)) -> StructType:
    """Schema of ``df`` less some columns, followed by the ``added`` ones (a DDL string)."""
    added = StructType.fromDDL(added)
    return StructType([f for f in df.schema if f.name not in without] + added.fields)


_written: dict[int, str] = {}


# Whether shuffle files go as soon as a query has ended, and not only when the JVM collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, large_shuffle: bool = False) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps start from files that every executor can read, so losing one
    costs no recomputation of what came before.  After a ``large_shuffle`` its
    files are removed at once.
    """
    path, conf = scratch_path(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true" if large_shuffle else before)
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    found = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[id(found)] = path
    weakref.finalize(found, _written.pop, id(found), None)
    return found


def discard(df: DataFrame) -> None:
    """Remove the files of a table that ``stored`` wrote in this process and nothing reads any more."""
    path = _written.pop(id(df))
    jvm = df.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
