"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input
columns. A null id or a null or empty text is not in itself a reason to drop a row. Duplicate rows
are reduced to one by the near-duplicate stage, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from trendlake.llm.decontamination import drop_contaminated
from trendlake.llm.documents import repartition_for_parallelism, read_table
from trendlake.llm.jaccard import drop_near_duplicates
from trendlake.llm.line_dedup import drop_repeated_lines
from trendlake.llm.piece_model import PieceModel, encode_documents
from trendlake.llm.queries import train_toxicity_model
from trendlake.scratch import materialize, scratch_scope
from trendlake.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels and drop the documents it classifies as toxic."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(
        repartition_for_parallelism(docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen three-line spans, and drop documents that contain nothing else."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster (five-word shingles, Jaccard similarity >= 80%)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into piece ids, returning the best segmentation and three alternatives."""
    return encode_documents(docs, PieceModel.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline on a folder of tables, and store the token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the result as Parquet")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
