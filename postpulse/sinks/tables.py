"""Result tables on shared storage with exactly-once appends and atomic replacement.

A table folder holds data folders and a ``_commits`` log. Every write goes to a
fresh, uniquely named folder (``attempt=<id>``), and only the folder named by a
commit record is visible, so a reader never sees half a batch or a mix of two
snapshots, and a replayed batch finds its record and writes nothing. An
interrupted attempt's folder is simply never referenced. Of the snapshots that one
application writes to a table, the latest few stay; others are left alone. Readers pin the committed folders when they build the DataFrame, so every report
derived from one read sees the same snapshot. Batches are known by their query and
number, so queries with checkpoints of their own may follow each other on one table;
they must not write to it at the same time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

COMMITS = "_commits"

_COMMIT_SCHEMA = StructType([
    StructField("kind", StringType(), False),
    StructField("query", StringType(), False),
    StructField("batch_id", LongType(), True),
    StructField("sequence", LongType(), False),
    StructField("path", StringType(), False),
    StructField("schema", StringType(), False),
    StructField("next_id", LongType(), False),
    StructField("committed_at", TimestampType(), False),
])

# Row ids count partitions in steps of this size.
_PARTITION_IDS = 1 << 33

# Snapshots of a table that stay for readers who began before the latest switch.
KEPT_SNAPSHOTS = 5

_own_snapshots: dict[str, list[str]] = {}  # written by this application, oldest first


def _commits(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(f"{table_dir}/{COMMITS}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], _COMMIT_SCHEMA)
        raise


def _is_committed(spark: SparkSession, table_dir: str, kind: str, query: str, batch_id: int) -> bool:
    log = _commits(spark, table_dir)
    same = (F.col("kind") == kind) & (F.col("query") == query) & (F.col("batch_id") == batch_id)
    return not log.where(same).isEmpty()


def next_row_id(spark: SparkSession, table_dir: str) -> int:
    """The first row id that no committed batch has used."""
    return _commits(spark, table_dir).agg(F.max("next_id")).first()[0] or 0


def with_row_ids(df: DataFrame, first_id: int = 0, name: str = "id") -> DataFrame:
    """Add a 64-bit id unique within the table: ``first_id`` plus a number unique in ``df``.

    A table has room for a thousand million partitions' worth of batches.
    """
    return df.withColumn(name, F.lit(first_id).cast("long") + F.monotonically_increasing_id())


def _write(df: DataFrame, table_dir: str, kind: str, query: str, batch_id: int | None,
           partition_by: tuple[str, ...], id_col: str | None = None) -> int:
    """Write ``df`` to a fresh folder and commit it; returns its place in the table's history."""
    spark = df.sparkSession
    last = _commits(spark, table_dir).agg(
        F.max(F.when(F.col("kind") == kind, F.col("sequence"))), F.max("next_id")).first()
    sequence, next_id = (-1 if last[0] is None else last[0]) + 1, last[1] or 0
    folder = f"{table_dir}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    if partition_by or id_col:
        # Row counts come from file footers, the largest id from one column.
        written = spark.read.schema(df.schema).parquet(folder)
        largest = F.max(id_col) if id_col else F.lit(None).cast("long")
        rows, largest = written.agg(F.count(F.lit(1)), largest).first()
        if largest is not None:
            next_id = (largest // _PARTITION_IDS + 1) * _PARTITION_IDS
        if partition_by and not rows:
            folder = ""  # a partitioned write without rows leaves nothing that can be read back
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = [(kind, query, batch_id, sequence, folder, df.schema.json(), next_id, now)]
    spark.createDataFrame(row, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_dir}/{COMMITS}")
    if kind == "version" and folder:
        _drop_outdated(spark, table_dir, folder)
    return sequence


def _drop_outdated(spark: SparkSession, table_dir: str, newest: str) -> None:
    """Remove snapshots that this application itself wrote and has since replaced several times."""
    own = _own_snapshots.setdefault(table_dir, [])
    own.append(newest)
    while len(own) > KEPT_SNAPSHOTS:
        path = spark._jvm.org.apache.hadoop.fs.Path(own.pop(0))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _consume(df: DataFrame) -> None:
    """Run a replayed batch without keeping its rows: a stateful query must still save its state."""
    df.write.format("noop").mode("overwrite").save()


def append_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: tuple[str, ...] = (),
                 query: str = "", id_col: str | None = None) -> bool:
    """Append one batch exactly once, with a ``batch_id`` column.

    A batch is known by ``query``, which a restart from a checkpoint keeps, and ``batch_id``.
    Returns False when it was committed before. ``id_col`` names the row ids, if the rows have
    any, so that the next batch can continue after them.
    """
    if _is_committed(df.sparkSession, table_dir, "append", query, batch_id):
        _consume(df)
        return False
    _write(df.withColumn("batch_id", F.lit(batch_id).cast("long")), table_dir, "append", query, batch_id,
           partition_by, id_col)
    return True


def _empty(spark: SparkSession, schema: StructType | None, commits: list, table_dir: str) -> DataFrame:
    if commits:
        schema = StructType.fromJson(json.loads(commits[-1]["schema"]))
    if schema is None:
        raise ValueError(f"nothing was ever committed in {table_dir}")
    return spark.createDataFrame([], schema)


def read_appended(spark: SparkSession, table_dir: str, schema: StructType | None = None,
                  batch_id: int | None = None) -> DataFrame:
    """Rows of all committed batches, with their ``batch_id`` column.

    Only the committed folders are listed into the scan; event-date partitions inside them stay
    prunable. ``schema`` is that of the table before its first batch. With ``batch_id`` only the
    batches of that number are read.
    """
    log = _commits(spark, table_dir).where("kind = 'append'")
    if batch_id is not None:
        log = log.where(F.col("batch_id") == batch_id)
    commits = log.orderBy("sequence").select("path", "schema").collect()
    paths = [c["path"] for c in commits if c["path"]]
    if not paths:
        rows = _empty(spark, schema, commits, table_dir)
        return rows if "batch_id" in rows.columns else rows.withColumn("batch_id", F.lit(None).cast("long"))
    return spark.read.option("basePath", table_dir).parquet(*paths).drop("attempt")


def replace_table(df: DataFrame, table_dir: str, batch_id: int | None = None, query: str = "",
                  partition_by: tuple[str, ...] = ()) -> bool:
    """Write a whole new snapshot and switch readers to it in one commit.

    With a ``batch_id`` the snapshot belongs to that batch of ``query``, and a replay of the batch
    changes nothing and returns False.
    """
    if batch_id is not None and _is_committed(df.sparkSession, table_dir, "version", query, batch_id):
        _consume(df)
        return False
    _write(df, table_dir, "version", query, batch_id, partition_by)
    return True


def _latest(spark: SparkSession, table_dir: str) -> list:
    log = _commits(spark, table_dir).where("kind = 'version'")
    return log.orderBy(F.desc("sequence")).select("path", "schema").limit(1).collect()


def read_current(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """The latest committed snapshot; an empty typed table when none exists yet."""
    latest = _latest(spark, table_dir)
    if not latest or not latest[0]["path"]:
        return _empty(spark, schema, latest, table_dir)
    return spark.read.option("basePath", table_dir).parquet(latest[0]["path"]).drop("attempt")


def merge_counts(new_counts: DataFrame, table_dir: str, keys: tuple[str, ...], batch_id: int,
                 count_col: str = "count", query: str = "") -> bool:
    """Add ``new_counts`` to the stored counts by key and publish the merged table.

    The merge is a union and a grouped sum, combined map-side; the result is a new snapshot
    committed in one step. Merging a batch that is already part of the table adds nothing.
    Returns False for such a replay.
    """
    spark = new_counts.sparkSession
    cols = list(keys) + [count_col]
    merged = new_counts.select(*cols)
    if _latest(spark, table_dir):
        merged = read_current(spark, table_dir).select(*cols).unionByName(merged)
    merged = merged.groupBy(*keys).agg(F.sum(count_col).cast("long").alias(count_col))
    return replace_table(merged, table_dir, batch_id, query)


def ensure_table(spark: SparkSession, table_dir: str, schema: StructType) -> None:
    """Create an empty snapshot with the declared schema when the table has none."""
    if not _latest(spark, table_dir):
        replace_table(spark.createDataFrame([], schema), table_dir)
