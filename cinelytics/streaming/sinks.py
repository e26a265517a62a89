"""Exactly-once sinks for streaming results.

``changelog`` keeps every micro-batch's output in its own folder named by batch id and
overwritten whole, so a batch re-run after a failure replaces its own output; the current
value of each key is its row from the latest batch.  Together with the query's checkpoint
(offsets and state) a restart neither loses nor repeats an update.

Snapshots bound the cost of reading the current state: a snapshot holds every key's latest
row up to some batch, and readers combine it with the batch folders after it only (a
partition filter on batch_id), so old batch folders are never read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Take a snapshot once this many batches have accumulated since the last one.
SNAPSHOT_EVERY = 50


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _numbered_dirs(spark: SparkSession, path: str, prefix: str, complete: bool) -> list[int]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if complete and not fs.exists(_fs(spark, f"{st.getPath().toString()}/_SUCCESS")[1]):
                continue
            out.append(int(name[len(prefix):]))
    return sorted(out)


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key: the latest snapshot plus the batches after it."""
    snaps = _numbered_dirs(spark, _snapshots(path), "upto=", complete=True)
    log = spark.read.parquet(path)
    if snaps:
        upto = snaps[-1]
        base = spark.read.parquet(f"{_snapshots(path)}/upto={upto}")
        log = base.withColumn("batch_id", F.lit(upto)).unionByName(
            log.where(F.col("batch_id") > upto).select(*base.columns, "batch_id")
        )
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def snapshot(spark: SparkSession, path: str, keys: Sequence[str], every: int = SNAPSHOT_EVERY) -> bool:
    """Write a snapshot when ``every`` batches have landed since the last one."""
    batches = _numbered_dirs(spark, path, "batch_id=", complete=False)
    snaps = _numbered_dirs(spark, _snapshots(path), "upto=", complete=True)
    last = snaps[-1] if snaps else -1
    if not batches or sum(b > last for b in batches) < every:
        return False
    upto = batches[-1]
    latest_by_key(spark, path, keys).write.mode("overwrite").parquet(
        f"{_snapshots(path)}/upto={upto}"
    )
    return True


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that keeps state, in two partitions a core at most.

    In every micro-batch each partition commits its state and writes its own file, however few rows
    it has.  A query keeps the number it starts with, also when it goes on from its checkpoint.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, before)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
