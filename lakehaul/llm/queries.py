"""Queries that run the operators with production settings on the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehaul.llm.chat import format_windows, parse_windows
from lakehaul.llm.cotraining import fit_quality_model, score_quality
from lakehaul.llm.decontamination import find_contamination
from lakehaul.llm.divergence import fit_references, evaluate_documents
from lakehaul.llm.language_model import score_documents
from lakehaul.llm.packing import tokenize_and_split, pack_documents, pack_pieces
from lakehaul.llm.secret_scan import find_secrets, fit_secret_forest
from lakehaul.llm.simhash import find_near_duplicate_groups
from lakehaul.llm.starter_findings import generate_synthetic_findings
from lakehaul.llm.tokenizing import resolve_tokenizer_path
from lakehaul.llm.training_order import write_training_shards
from lakehaul.llm.web_archives import locate_records, read_records, write_archives
from lakehaul.operators.frames import repartition_if_small
from lakehaul.scratch import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT_ID = 49407
SEQUENCE_LENGTH = 2048
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read(spark, data_dir, "documents"))


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it matches a language in the corpus."""
    docs = documents(spark, data_dir)
    return evaluate_documents(docs, fit_references(docs))


def training_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled token shards, then read back every slot with a checksum of its token ids."""
    shards = write_training_shards(
        documents(spark, data_dir),
        new_scratch_path(spark, "shards"),
        resolve_tokenizer_path(TOKENIZER),
        end_id=END_OF_TEXT_ID,
        key="epoch-0",
        sequence_length=SEQUENCE_LENGTH,
    )
    return shards.sequences(spark).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = find_near_duplicate_groups(
        documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credentials detected in each document and its redacted text."""
    return find_secrets(
        documents(spark, data_dir),
        fit_secret_forest(generate_synthetic_findings(spark)),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed sequences."""
    return packing_plan(documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_LENGTH, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Return the sequences described by `packing_plan`, with their token ids."""
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_LENGTH, end_id=0
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back, and hash each conversation's turns and loss text.

    SHA-256 needs its entire input in one task, so unlike formatting, this audit collects each conversation into one row.
    """
    windows = parse_windows(format_windows(turns, SEQUENCE_LENGTH)).selectExpr(
        "conv_id",
        "first_turn",
        r"array_join(transform(new_turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS listing",
        "loss_text",
        "size(new_turns) AS n_turns",
        "length(text) AS n_chars",
    )
    conversations = windows.groupBy("conv_id").agg(
        F.expr(
            "sort_array(collect_list(struct(first_turn, listing, loss_text))) AS parts"
        ),
        F.sum("n_turns").alias("n_turns"),
        F.sum(F.length("loss_text")).alias("loss_chars"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.listing, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.loss_text, ''), 256) AS loss_sha256",
        "formatted_chars",
        "CAST(size(parts) AS BIGINT) AS n_windows",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to packaged archives, then read each record back by byte range and return its metadata."""
    packages = write_archives(
        read(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    records = read_records(locate_records(packages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a classifier co-trained on the labels."""
    docs = documents(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs, read(spark, data_dir, "labels")))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, returning the matched item and word range."""
    contamination = find_contamination(
        documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "* EXCEPT (leaked_words)",
        "size(leaked_words) AS n_leaked_words",
        "array_min(leaked_words) AS first_word",
        "array_max(leaked_words) AS last_word",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-likelihood under a hidden Markov model trained on 80% of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(documents(spark, data_dir), held_out)
