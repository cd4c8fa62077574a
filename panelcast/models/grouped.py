"""Fit one boosted-tree model per key in a single Spark job.

Rows with a null label are excluded from training. Keys without training rows produce no model or output rows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    arrow_udf,
    col,
    concat,
    inline,
    lit,
    posexplode,
    raise_error,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from panelcast.models import batches, boosting
from panelcast.schema import require_columns
from panelcast.settings import Boosting


def encode_forests(forests: list[np.ndarray]) -> pa.Array:
    """Serialize forests into a model table's `trees` column, copying the data only once."""
    data, offsets = boosting.serialize_forests(forests)
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(forests), buffers)


def decode_forests(trees: pa.Array, n_trees: pa.Array) -> list[np.ndarray]:
    """Deserialize forests from a model table's `trees` and `n_trees` columns."""
    return [
        np.frombuffer(blob.as_buffer(), boosting.LEAF_DTYPE).reshape(count, -1)
        for blob, count in zip(trees, n_trees.to_pylist())
    ]


def _predict_series(forests: list[np.ndarray], matrix: pa.Array) -> pa.Array:
    """Return a list of predictions for each series in an `as_matrix` column, using that series' model."""
    sizes = batches.lengths(matrix.field(0))
    predictions = [
        boosting.predict(
            forests[chunk], batches.matrix_to_numpy(matrix[chunk]), sizes[chunk]
        )
        for chunk in batches.iter_chunk_slices(sizes)
    ]
    return batches.to_lists(np.concatenate(predictions), sizes)


def _predict_rows(
    forests: list[np.ndarray], x: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Score each sample in `x` with the forest indexed by `model`, which must be sorted in ascending order."""
    model_ids, starts, sizes = np.unique(model, return_index=True, return_counts=True)
    predictions = np.empty(len(model))
    for chunk in batches.iter_chunk_slices(sizes):
        row_slice = slice(starts[chunk.start], starts[chunk.start] + sizes[chunk].sum())
        predictions[row_slice] = boosting.predict(
            [forests[model_id] for model_id in model_ids[chunk]],
            x[:, row_slice],
            sizes[chunk],
        )
    return predictions


def _fit_chunk(
    labels: pa.Array,
    matrix: pa.Array,
    params: Boosting,
    predict: bool,
    trees: bool = False,
) -> pa.Array:
    sizes = batches.lengths(labels)
    x = batches.matrix_to_numpy(matrix)
    y = batches.values(labels)
    train_mask = ~np.isnan(y)
    model_ids = np.repeat(np.arange(len(sizes)), sizes)
    train_rows = np.bincount(model_ids[train_mask])
    forests, residuals, train_predictions = boosting.fit_and_score(
        x[:, train_mask], y[train_mask], train_rows, params
    )
    fields = {
        "train_rows": pa.array(train_rows),
        "train_rmse": pa.array(
            np.sqrt(np.bincount(model_ids[train_mask], residuals**2) / train_rows)
        ),
        "importances": pa.array(
            [boosting.split_counts(forest, len(x)) for forest in forests]
        ),
    }
    if predict:
        predictions = np.empty(len(y))
        predictions[train_mask] = train_predictions
        if not train_mask.all():
            predictions[~train_mask] = _predict_rows(
                forests, x[:, ~train_mask], model_ids[~train_mask]
            )
        fields["predictions"] = batches.to_lists(predictions, sizes)
    if trees:
        fields["trees"] = encode_forests(forests)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _finite_or_null(label: Column) -> Column:
    return when(F.abs(label) < float("inf"), label.cast("double"))


def _with_fit(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    label: Column,
    params: Boosting,
    predict: bool = False,
    trees: bool = False,
    alongside: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key with its `rows` and a `fit` struct that optionally includes predictions and trees."""
    require_columns(df.columns, features, "the training table")
    optional_fields = (", predictions array<double>" if predict else "") + (
        ", trees binary" if trees else ""
    )

    @arrow_udf(
        f"train_rows bigint, train_rmse double, importances array<bigint>{optional_fields}"
    )
    def fit_trees(labels: pa.Array, matrix: pa.Array) -> pa.Array:
        chunks = batches.iter_chunk_slices(batches.lengths(labels), batches.FIT_ROWS)
        return pa.concat_arrays(
            [
                _fit_chunk(labels[chunk], matrix[chunk], params, predict, trees)
                for chunk in chunks
            ]
        )

    labelled_df = df.withColumn("_label", _finite_or_null(label))
    labels = col("rows._label")
    trainable_df = batches.collect_rows_by_key(labelled_df, key).where(
        array_max(labels).isNotNull()
    )
    if alongside is not None:
        trainable_df = trainable_df.join(alongside.hint("merge"), list(key))
    return trainable_df.withColumn(
        "fit", fit_trees(labels, batches.as_matrix("rows", features))
    )


def fit_models(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    label: Column,
    params: Boosting = Boosting(),
    alongside: DataFrame | None = None,
    with_trees: bool = True,
) -> DataFrame:
    """Fit the models and return a Parquet-compatible table of `trees` and training statistics, one row per key.

    `alongside` must have one row per key. It is inner-joined before fitting to avoid shuffling the trees.
    Spark cannot prune Python UDF output, so pass `with_trees=False` if the `trees` column is not needed.
    """
    train_df = df.where(label.isNotNull())
    labels = col("rows._label")
    n = col("fit.train_rows")
    sum_squares = aggregate(
        labels, lit(0.0), lambda acc, x: acc + (x - col("label_mean")) ** 2
    )
    return (
        _with_fit(
            train_df,
            key,
            features,
            label,
            params,
            trees=with_trees,
            alongside=alongside,
        )
        .withColumn(
            "label_mean", aggregate(labels, lit(0.0), lambda acc, x: acc + x) / n
        )
        .select(
            *key,
            lit(list(features)).alias("features"),
            "fit.train_rows",
            size(array_distinct("rows.week")).cast("bigint").alias("train_weeks"),
            "label_mean",
            sqrt(sum_squares / n).alias("label_std"),
            "fit.train_rmse",
            "fit.importances",
            lit(params.trees).alias("n_trees"),
            *(["fit.trees"] if with_trees else []),
            *([] if alongside is None else alongside.drop(*key).columns),
        )
    )


def _explode_predictions(
    grouped_df: DataFrame, predictions: Column, output_col: str
) -> DataFrame:
    """Explode the output of `collect_rows_by_key`, adding each row's prediction and `position` within its group."""
    pairs = arrays_zip(col("rows").alias("row"), predictions.alias("prediction"))
    exploded_df = grouped_df.select("*", posexplode(pairs).alias("position", "pair"))
    return exploded_df.select(
        "*", "pair.row.*", col("pair.prediction").alias(output_col)
    )


def apply_models(
    df: DataFrame,
    models_df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add `output`, the prediction of the key's own model. Fails on a model fitted to other features."""
    require_columns(df.columns, features, "the table to score")

    @arrow_udf("array<double>")
    def apply_trees(trees: pa.Array, n_trees: pa.Array, matrix: pa.Array) -> pa.Array:
        return _predict_series(decode_forests(trees, n_trees), matrix)

    mismatch_error = raise_error(
        concat(
            lit("model was fitted to other features: "), array_join("features", ", ")
        )
    )
    trees = when(col("features") == lit(list(features)), col("trees")).otherwise(
        mismatch_error
    )
    grouped_df = (
        batches.collect_rows_by_key(df, key)
        .join(models_df.select(*key, "n_trees", trees.alias("trees")), list(key))
        .withColumn(
            "scores",
            apply_trees("trees", "n_trees", batches.as_matrix("rows", features)),
        )
    )
    return _explode_predictions(grouped_df, col("scores"), output_col).select(
        *df.columns, output_col
    )


def fit_and_apply(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    label: Column,
    output_col: str,
    params: Boosting = Boosting(),
) -> DataFrame:
    """Fit a model per key and add its predictions as `output_col` in the same task, without transferring trees.

    The model's `train_rows` and `importances` are set on the first row of each key and null on the others,
    so one saved table provides both the predictions and the `rank_features` input from the same fit.
    """
    grouped_df = _with_fit(df, key, features, label, params, predict=True)
    model_stats = (
        when(col("position") == 0, col("fit")[name]).alias(name)
        for name in ("train_rows", "importances")
    )
    return _explode_predictions(grouped_df, col("fit.predictions"), output_col).select(
        *df.columns, output_col, *model_stats
    )


def _fit_and_test_chunk(
    labels_and_folds: pa.Array, matrix: pa.Array, params: Boosting
) -> pa.Array:
    sizes = batches.lengths(labels_and_folds.field(0))
    x = batches.matrix_to_numpy(matrix)
    y, last_train_fold, test_fold = batches.matrix_to_numpy(labels_and_folds)
    model_ids = np.repeat(np.arange(len(sizes)), sizes)
    predictions = np.zeros(len(y))
    scored_mask = np.zeros(len(y), bool)
    for fold in np.unique(test_fold[~np.isnan(test_fold)]):
        train_mask = ~np.isnan(y) & (last_train_fold >= fold)
        if train_mask.any():
            fitted_ids, train_rows = np.unique(
                model_ids[train_mask], return_counts=True
            )
            forests, _ = boosting.fit(
                x[:, train_mask], y[train_mask], train_rows, params
            )
            test_mask = (test_fold == fold) & np.isin(model_ids, fitted_ids)
            test_rows = np.bincount(model_ids[test_mask], minlength=len(sizes))[
                fitted_ids
            ]
            predictions[test_mask], scored_mask[test_mask] = (
                boosting.predict(forests, x[:, test_mask], test_rows),
                True,
            )
    return batches.to_lists(pa.array(predictions, mask=~scored_mask), sizes)


def fit_and_test_folds(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    label: Column,
    output_col: str,
    params: Boosting = Boosting(),
) -> DataFrame:
    """Fit a model per key and fold, and return the test rows with their predictions in `output_col`.

    A row is used for training in folds up to `trains_until` and for testing in `fold`; either may be null. Each
    key's rows are shuffled and sent to Python only once, regardless of the number of folds.
    """
    require_columns(df.columns, features, "the training table")

    @arrow_udf("array<double>")
    def fit_trees(labels_and_folds: pa.Array, matrix: pa.Array) -> pa.Array:
        chunks = batches.iter_chunk_slices(
            batches.lengths(labels_and_folds.field(0)), batches.FIT_ROWS
        )
        return pa.concat_arrays(
            [
                _fit_and_test_chunk(labels_and_folds[chunk], matrix[chunk], params)
                for chunk in chunks
            ]
        )

    labels_and_folds = batches.as_matrix("rows", ["_label", "trains_until", "fold"])
    grouped_df = batches.collect_rows_by_key(
        df.withColumn("_label", _finite_or_null(label)), key
    )
    grouped_df = grouped_df.withColumn(
        output_col, fit_trees(labels_and_folds, batches.as_matrix("rows", features))
    )
    scored_pairs = F.filter(
        arrays_zip("rows", output_col), lambda pair: pair[output_col].isNotNull()
    )
    return (
        grouped_df.select(*key, inline(scored_pairs))
        .select(*key, "rows.*", output_col)
        .select(*df.columns, output_col)
    )


def rank_features(
    fitted_df: DataFrame, key: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return each feature's `importance` (split count) and rank within each model."""
    entries = (
        struct((-col("importances")[index]).alias("order"), lit(name).alias("feature"))
        for index, name in enumerate(features)
    )
    # Let posexplode drop rows without a model. A filter would be pushed down and make Spark fit twice.
    ranking = when(col("train_rows").isNotNull(), sort_array(array(*entries)))
    ranked_df = fitted_df.select(
        *key, "train_rows", posexplode(ranking).alias("position", "entry")
    )
    return ranked_df.select(
        *key,
        "entry.feature",
        "train_rows",
        (-col("entry.order")).alias("importance"),
        (col("position") + 1).alias("importance_rank"),
    )
