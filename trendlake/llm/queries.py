"""Queries that run the corpus operators with production settings on a directory of tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import warc
from trendlake.llm.decontamination import measure_contamination
from trendlake.llm.documents import in_fold, repartition_for_parallelism, read_table
from trendlake.llm.jaccard import jaccard_join
from trendlake.llm.language import LanguageModel
from trendlake.llm.line_dedup import dedup_lines
from trendlake.llm.phrase_index import PhraseIndex
from trendlake.llm.piece_model import PieceModel, encode_documents
from trendlake.llm.sharding import ShardTable
from trendlake.llm.toxicity import ToxicityModel
from trendlake.llm.warc_files import read_records
from trendlake.scratch import scratch_path

SHARDS = [f"shard-{number:03}" for number in range(256)]


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and links (5-word shingles, Jaccard >= 0.8)."""
    return jaccard_join(_read_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify each document's languages, excluding the ``held_out`` 25% from model training."""
    docs = _read_documents(spark, tables_dir)
    is_held_out = in_fold(2, folds=4)
    prediction = LanguageModel.fit(docs.filter(~is_held_out)).identify("text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.mixture"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages to WARC files and read them back, each with its assembled ``capture``."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_pages(
        read_table(spark, tables_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    captures = warc.assemble_captures(
        warc.drop_response_payloads(read_records(spark, archive_dir))
    )
    payload_record = F.coalesce("original.response", "response")
    capture_cols = ["request", "response", "metadata", "other_requests"]
    pages = warc.resolve_revisits(captures).select(
        warc.get_metadata_value("metadata", "page-id").cast("long").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "response.record_type",
        warc.get_metadata_value("original.metadata", "page-id")
        .cast("long")
        .alias("refers_to"),
        *capture_cols,
    )
    return (
        warc.with_response_payloads(pages)
        .withColumn("capture", F.struct(*capture_cols))
        .drop(*capture_cols)
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from each document any three-line span that occurred earlier in the corpus."""
    return dedup_lines(_read_documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    return ShardTable(SHARDS).place(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations, with a round-trip check."""
    return encode_documents(_read_documents(spark, tables_dir), PieceModel.load())


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in each document that fall in a 10-gram shared with a benchmark item."""
    index = PhraseIndex.build(
        _read_documents(spark, tables_dir), scratch_path(spark, "phrase-index")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(
        index, read_table(spark, tables_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "near_item_ids",
        "matches",
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity score and matched clauses.

    The labels of ``held_out`` documents are excluded from training.
    """
    model = train_toxicity_model(spark, tables_dir)
    analysed_df = _read_documents(spark, tables_dir).select(
        "doc_id", model.analyse("text").alias("found")
    )
    score = model.score(F.col("found"))
    return analysed_df.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "found.clauses",
    )


def train_toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Train the toxicity model on 80% of the labels."""
    train_labels = read_table(spark, tables_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return ToxicityModel.fit(_read_documents(spark, tables_dir), train_labels)


def _is_toxicity_holdout() -> Column:
    return in_fold(0, folds=5)


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, tables_dir, "documents"))
