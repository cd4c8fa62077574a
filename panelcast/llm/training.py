"""Shared training utilities for the document classifiers: bounded sampling of labelled texts and an optimiser."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from panelcast.llm.columns import valid_utf8_text
from panelcast.sources.folders import materialize

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample. Documents are sampled by id hash and never truncated.

    Documents larger than 1/16 of `max_bytes` are skipped.
    """

    max_documents: int = 8_000
    max_bytes: int = 16 << 20


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, limits: SampleLimits
) -> pa.Table:
    """Collect a deduplicated sample of texts with a 0/1 `label`, in an order independent of partitioning.

    Labels that are null or match no document are ignored. Conflicting labels for an id or a text resolve to 1.
    """
    valid_labels_df = labels_df.where(
        col("doc_id").isNotNull() & col(label_col).isNotNull()
    )
    sampled_ids_df = valid_labels_df.groupBy("doc_id").agg(
        F.max((col(label_col).cast("int") > 0).cast("int")).alias("label")
    )
    sampled_ids_df = (
        sampled_ids_df.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limits.max_documents)
    )
    texts_df = docs_df.select("doc_id", valid_utf8_text().alias("text")).where(
        octet_length("text") <= limits.max_bytes // 16
    )
    # Keep one text per id so that duplicate ids cannot push the sample over its limit.
    sample_df = (
        texts_df.join(broadcast(sampled_ids_df), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    deduplicated_df = sample_df.groupBy("text").agg(
        F.max("label").alias("label"), F.min("draw").alias("draw")
    )
    sample_df = materialize(deduplicated_df, "sample")

    sizes = (
        sample_df.select("draw", octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    over_limit_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > limits.max_bytes
    ]
    if len(over_limit_hashes):
        sample_df = sample_df.where(col("draw") < int(over_limit_hashes[0]))
    return (
        sample_df.toArrow().sort_by("draw").select(["text", "label"]).combine_chunks()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize_adam(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    n_steps: int,
    learning_rate: float,
) -> Weights:
    """Minimise a loss with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, n_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.001 * (grad * grad - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
