"""Session settings, table access and scratch folders.

All jobs assume UTC for the session clock: provider timestamps carry their
own offsets, and values without one are read as UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  ANSI mode stays on; parsing uses try_ forms.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parsing JSON payloads costs far more CPU per byte than moving them, so
    # post-shuffle partitions are kept smaller than Spark's 64 MB default.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM never compiles methods of over 8000 bytes.  Rules and field maps of all
    # layouts in one stage exceed that; Spark then splits them into smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A repeated JSON key keeps its last value, as JSON readers commonly do.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators depend on."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Use other runtime settings for a while."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "keelson") -> SparkSession:
    """Create (or reuse) a session with the library's settings and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    When a local session names none, a fresh folder is made and registered as
    its checkpoint folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="keelson-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def local_path(path: str) -> str | None:
    """The local file-system path of a folder URI, or None for remote stores."""
    if path.startswith("file:"):
        return "/" + path[len("file:") :].lstrip("/")
    if ":" in path.split("/", 1)[0]:
        return None
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run.

    Returned as a plain path when the root is on the local file system (as
    in tests), otherwise as the store's URI.
    """
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
        return local
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder.

    Used between the steps of a multi-write job so that a retry reuses the
    saved change set instead of recomputing it against tables already
    rewritten, and so that lost executors do not force a replay from source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as a Parquet table in the shared checkpoint folder and read it back.

    Unlike an RDD checkpoint, the written table is columnar, carries size
    statistics for the optimizer and splits into as many read tasks as its
    size calls for.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def written(spark: SparkSession, path: str) -> bool:
    """Whether a completely written table stands at the path, in any store that Spark reads."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as the whole table at the path and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_table(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Add the rows whose key the table at the path lacks and return the whole table.

    Stored rows are never rewritten, so appending the same rows again adds nothing.
    """
    spark, schema = rows.sparkSession, rows.schema
    if written(spark, path):
        rows = rows.join(spark.read.schema(schema).parquet(path).select(*key), key, "left_anti").select(*schema.names)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy access to a folder holding one Parquet file or folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @cached_property
    def landed_lines(self) -> DataFrame:
        return self.read("landed_lines")

    @cached_property
    def landed_objects(self) -> DataFrame:
        return self.read("landed_objects")

    @cached_property
    def adapter_routes(self) -> DataFrame:
        return self.read("adapter_routes")

    @cached_property
    def batch_runs(self) -> DataFrame:
        return self.read("batch_runs")

    @cached_property
    def batch_rules(self) -> DataFrame:
        return self.read("batch_rules")

    @cached_property
    def feed_configs(self) -> DataFrame:
        return self.read("feed_configs")

    @cached_property
    def watermarks(self) -> DataFrame:
        return self.read("watermarks")

    @cached_property
    def pull_attempts(self) -> DataFrame:
        return self.read("pull_attempts")

    @cached_property
    def queue_deliveries(self) -> DataFrame:
        return self.read("queue_deliveries")

    @cached_property
    def final_game_tx(self) -> DataFrame:
        return self.read("final_game_tx")

    @cached_property
    def change_events(self) -> DataFrame:
        return self.read("change_events")

    @cached_property
    def player_accounts(self) -> DataFrame:
        return self.read("player_accounts")
