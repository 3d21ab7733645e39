"""Idempotent upsert of delivered batches into a keyed table.

Rows are kept in blocks of keys: neighbouring numbers for an integer key, a share of the hashes for any
other. A batch rewrites only the blocks that its keys fall into, so that its cost depends on the batch and
not on the size of the table. Ids that grow with time keep a delivery and its corrections within few blocks.

The new version of the touched blocks is written to the batch's own folder, and only then is the batch
recorded with the blocks it touched. The table is the latest recorded version of every block. A recorded
batch is skipped and a batch that was interrupted before is written again, so reruns and restarts
give the same table. Each key keeps its newest row by version (``latest_per_key``), so the result doesn't
depend on how rows are split into batches. Earlier versions of a block stay as they are, readable for jobs
that began before; ``superseded_blocks`` lists them for whoever cleans up.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import col
from tablelens.operators.dedup import latest_per_key

#: neighbouring integer keys in one block, and blocks for keys of other types
BLOCK_KEYS = 1 << 16
HASH_BLOCKS = 256

_BLOCK = "__block"
_LOG_SCHEMA = "batch_id string, seq int, blocks array<long>, columns string"


def _log_path(root: str) -> str:
    return os.path.join(root, "_applied_batches")


def _log(spark: SparkSession, root: str) -> list:
    """Recorded batches in the order of application."""
    if not _exists(spark, _log_path(root)):
        return []
    return spark.read.schema(_LOG_SCHEMA).json(_log_path(root)).orderBy("seq").collect()


def applied_batches(spark: SparkSession, root: str) -> list[str]:
    """Batch ids already applied, in application order."""
    return [r["batch_id"] for r in _log(spark, root)]


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it (local, HDFS, S3)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _block_of(df: DataFrame, key: str, block_keys: int) -> Column:
    if isinstance(df.schema[key].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        block = F.floor(col(key) / F.lit(block_keys))
    else:
        block = F.pmod(F.xxhash64(col(key)), F.lit(HASH_BLOCKS))
    return F.coalesce(block.cast("long"), F.lit(-1).cast("long"))


def _block_path(root: str, batch_id: str, block: int) -> str:
    return os.path.join(root, "versions", batch_id, f"{_BLOCK}={block}")


def _versions(log: list) -> dict[int, str]:
    """The batch that last wrote each block."""
    return {block: entry["batch_id"] for entry in log for block in entry["blocks"]}


def _read_blocks(spark: SparkSession, root: str, log: list, blocks: set[int] | None = None) -> DataFrame | None:
    paths = [_block_path(root, batch, block) for block, batch in sorted(_versions(log).items())
             if blocks is None or block in blocks]
    if not log:
        return None
    schema = T.StructType.fromJson(json.loads(log[0]["columns"]))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The table after the last applied batch (None before the first)."""
    return _read_blocks(spark, root, _log(spark, root))


def superseded_blocks(spark: SparkSession, root: str) -> list[str]:
    """Folders of block versions that the current table no longer reads."""
    log = _log(spark, root)
    latest = _versions(log)
    return [_block_path(root, e["batch_id"], b) for e in log for b in e["blocks"] if latest[b] != e["batch_id"]]


def apply_batch(spark: SparkSession, root: str, batch_id: str, batch: DataFrame, key: str,
                version: str, block_keys: int = BLOCK_KEYS) -> bool:
    """Upsert one batch; returns False when the batch was already applied. ``block_keys`` must stay the
    same for the life of a table."""
    log = _log(spark, root)
    if any(entry["batch_id"] == batch_id for entry in log):
        return False
    block = _block_of(batch, key, block_keys)
    touched = sorted(r[0] for r in batch.select(block.alias(_BLOCK)).distinct().collect())
    current = _read_blocks(spark, root, log, set(touched))
    merged = latest_per_key(batch if current is None else current.unionByName(batch.select(*current.columns)), key, version)
    (merged.withColumn(_BLOCK, block).hint("rebalance", _BLOCK).write.mode("overwrite").partitionBy(_BLOCK)
     .parquet(os.path.join(root, "versions", batch_id)))
    columns = log[0]["columns"] if log else batch.schema.json()
    spark.createDataFrame([(batch_id, len(log), touched, columns)], _LOG_SCHEMA).write.mode("append").json(_log_path(root))
    return True


def merge_batches(spark: SparkSession, root: str, batches: list[tuple[str, DataFrame]], key: str,
                  version: str, block_keys: int = BLOCK_KEYS) -> DataFrame:
    """Apply batches in order (skipping applied ones) and return the resulting table."""
    for batch_id, batch in batches:
        apply_batch(spark, root, batch_id, batch, key, version, block_keys)
    table = current_table(spark, root)
    if table is None:
        raise ValueError("no batch applied")
    return table
