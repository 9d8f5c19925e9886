"""Checkpoint intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakehaul.errors import LakehaulError

_CHECKPOINT_DIR_LOCK = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not is_local(spark):
                raise LakehaulError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lakehaul-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that every subsequent action sees the same rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, label: str, zstd_level: int = 3) -> DataFrame:
    """Like `materialize`, but write Parquet for compression, column pruning and accurate size statistics."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.option("parquet.compression.codec.zstd.level", zstd_level).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
