"""From raw documents to token ids: drop toxic texts, copies, near copies and benchmark leaks, then tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `labels` and `benchmark`
tables. Every stage except the last filters `docs` without modifying the remaining rows.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import decontamination, exact_dedup, jaccard_join, pieces, toxicity
from panelcast.llm.linking import SimilarityConfig
from panelcast.llm.piece_model import load_model
from panelcast.session import build_session
from panelcast.sources.folders import materialize
from panelcast.sources.tables import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity tagger on the labeled documents and drop the documents it flags."""
    return toxicity.fit_toxicity_model(
        docs, Tables(spark, sf_dir)["labels"]
    ).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping one document per distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join.drop_similar(
        docs, SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and flag whether they decode back to the original."""
    return pieces.encode(docs, load_model(), verify=True).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's `documents`, writing each result as Parquet under `spark.checkpoint.dir`."""
    docs = Tables(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
