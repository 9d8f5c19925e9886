"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder must contain `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Each stage reads
the previous stage's output, which is materialized as Parquet. The command writes these intermediate results and
the training sequences to the output folder. When rerun, it resumes after the last completed stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakehaul.llm.cotraining import drop_low_quality, fit_quality_model
from lakehaul.llm.decontamination import drop_contaminated
from lakehaul.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    packed_sequences,
    packing_plan,
    read,
)
from lakehaul.llm.secret_scan import fit_secret_forest, redact_secrets
from lakehaul.llm.simhash import drop_near_duplicates
from lakehaul.llm.starter_findings import generate_synthetic_findings
from lakehaul.operators.frames import repartition_if_small
from lakehaul.scratch import materialize_as_parquet
from lakehaul.session import build_session
from lakehaul.storage import Storage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier co-trained on the documents and labels."""
    docs = repartition_if_small(docs)
    return drop_low_quality(
        docs, fit_quality_model(docs, read(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(
        repartition_if_small(docs), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        repartition_if_small(docs), read(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped."""
    return redact_secrets(
        repartition_if_small(docs),
        fit_secret_forest(generate_synthetic_findings(spark)),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packing_plan(repartition_if_small(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus folder and return the final stage's output."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def export(
    spark: SparkSession, corpus_folder: str, output_folder: str
) -> dict[str, str]:
    """Export training data and return each stage's output path under `output_folder`.

    The final output, `sequences`, contains the packed token ids rather than the packing plan.
    Stages completed by an earlier call are skipped, so use a separate output folder for each corpus.
    """
    storage = Storage(spark, output_folder)
    stage_paths = {}
    docs = read(spark, corpus_folder, "documents")
    for name, stage in STAGES[:-1]:
        stage_paths[name] = _materialize_once(
            storage, name, partial(stage, spark, docs, corpus_folder)
        )
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths | {
        "sequences": _materialize_once(
            storage, "sequences", partial(packed_sequences, repartition_if_small(docs))
        )
    }


def _materialize_once(
    storage: Storage, name: str, build_df: Callable[[], DataFrame]
) -> str:
    """Return the path of a stage's output, writing it first if no completed output exists.

    Each attempt writes to a new folder, so partial output from a killed attempt is never read.
    """
    if success_markers := storage.matches(f"{storage.root}/{name}/*/_SUCCESS"):
        return min(success_markers).removesuffix("/_SUCCESS")
    output_path = storage.new_folder(f"{storage.root}/{name}")
    build_df().write.parquet(output_path, compression="zstd")
    return output_path


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and pack a corpus."
    )
    parser.add_argument("corpus_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    results = export(
        build_session("corpus-pipeline"),
        arguments.corpus_folder,
        arguments.output_folder,
    )
    print(*(f"{name}: {folder}" for name, folder in results.items()), sep="\n")
