"""Predefined queries that run the corpus operators on a folder of Parquet tables. Each takes `(spark, folder)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    line_dedup,
    pieces,
    quality,
    substring_dedup,
    suffix_tree,
    toxicity,
)
from panelcast.llm.columns import in_fold
from panelcast.llm.linking import SimilarityConfig
from panelcast.llm.piece_model import load_model
from panelcast.sources.tables import Tables

# Classifier scores at or above this threshold are predicted as label 1.
DECISION_THRESHOLD = 0.3


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder)["documents"].select("doc_id", "text")


def _select_predictions(
    scored_docs: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    return pieces.encode(
        _load_documents(spark, folder), load_model(), verify=True
    ).drop("text")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of about 50 words or more, keeping the first occurrence in the corpus."""
    return substring_dedup.remove_repeated_passages(_load_documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical copy and the size of its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(_load_documents(spark, folder))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate runs of one or more lines, keeping the first occurrence in the corpus."""
    return line_dedup.remove_repeated_runs(_load_documents(spark, folder), min_run=1)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_join.similar_components(
        _load_documents(spark, folder),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benchmark items found in each document and their positions."""
    return decontamination.flag_contaminated(
        _load_documents(spark, folder), Tables(spark, folder)["benchmark"]
    ).drop("text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree language model trained on 80% of the corpus."""
    docs = _load_documents(spark, folder)
    held_out = in_fold(5, 1)
    scored_docs = suffix_tree.fit_language_model(docs.where(~held_out)).score(docs)
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), *scored_docs.columns[1:]
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score from a classifier trained on 80% of the labels."""
    docs = _load_documents(spark, folder)
    held_out = in_fold(5, 0)
    model = quality.fit_quality_model(
        docs, Tables(spark, folder)["labels"].where(~held_out)
    )
    return _select_predictions(model.score(docs), held_out, "n_passages", "decisive")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans from a tagger trained on 75% of the labels."""
    docs = _load_documents(spark, folder)
    held_out = in_fold(4, 2)
    model = toxicity.fit_toxicity_model(
        docs, Tables(spark, folder)["labels"].where(~held_out)
    )
    return _select_predictions(model.score(docs), held_out, "spans")
