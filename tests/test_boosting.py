"""Tests for batched gradient boosting, checked against a single-model reference implementation."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast import Boosting
from panelcast.models import batches, boosting, grouped
from panelcast.models.small_trees import Lanes
from tests import brute_force


def generate_samples(seed, sizes):
    """Generate `(x, y, sizes)` with one continuous, one discrete, one binary and one constant feature."""
    rng = np.random.default_rng(seed)
    num_rows = sum(sizes)
    x = np.array(
        [
            rng.normal(size=num_rows),
            rng.integers(0, 6, num_rows),
            rng.random(num_rows) < 0.3,
            np.ones(num_rows),
        ]
    )
    return (
        x,
        np.sin(2 * x[0]) + x[1] * x[2] + rng.normal(0, 0.3, num_rows),
        np.array(sizes),
    )


def make_group_slices(sizes):
    return [slice(end - size, end) for size, end in zip(sizes, np.cumsum(sizes))]


@pytest.mark.parametrize(
    "shape", [Boosting(trees=25), Boosting(trees=4, learning_rate=0.5, min_leaf_rows=5)]
)
def test_predictions_match_brute_force(shape):
    x, y, sizes = generate_samples(0, [124, 1, 39, 40, 61, 90])
    x_test = generate_samples(1, sizes)[0]
    predictions = boosting.predict(boosting.fit(x, y, sizes, shape)[0], x_test, sizes)
    for rows in make_group_slices(sizes):
        assert predictions[rows] == pytest.approx(
            brute_force.fit_predict_boosted_trees(
                x.T[rows], y[rows], x_test.T[rows], shape
            )
        )


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 1000), st.lists(st.integers(1, 130), min_size=2, max_size=5))
def test_model_is_bitwise_identical_in_any_batch(seed, sizes):
    x, y, sizes = generate_samples(seed, sizes)
    y[: sizes[0]] *= 1e12
    config = Boosting(trees=8)
    batch_forests, residuals = boosting.fit(x, y, sizes, config)
    predictions = boosting.predict(batch_forests, x, sizes)
    for i, rows in enumerate(make_group_slices(sizes)):
        standalone_forests, _ = boosting.fit(x[:, rows], y[rows], sizes[[i]], config)
        assert standalone_forests[0].tobytes() == batch_forests[i].tobytes()
        assert np.array_equal(
            boosting.predict(standalone_forests, x[:, rows], sizes[[i]]),
            predictions[rows],
        )
        assert np.mean(residuals[rows] ** 2) <= np.var(y[rows]) * (1 + 1e-12)


def test_predicts_mean_when_too_few_rows_to_split():
    x = np.arange(8.0)[None]
    y = np.arange(100.0, 108.0)
    sizes = np.array([8])
    forests, _ = boosting.fit(x, y, sizes, Boosting())
    assert boosting.predict(forests, x, sizes).tolist() == [103.5] * 8
    assert boosting.split_counts(forests[0], 1).tolist() == [0]


def test_fits_step_function_and_ignores_nan_and_constant_features():
    week = np.arange(60.0)
    x = np.array([np.full(60, np.nan), np.ones(60), week])
    sizes = np.array([60])
    forests, residuals = boosting.fit(x, 10.0 * (week >= 25), sizes, Boosting())
    assert np.abs(residuals).max() < 1e-3
    assert boosting.split_counts(forests[0], 3).tolist() == [0, 0, 100]
    assert set(forests[0]["threshold"][:, 1]) == {24.5}


def test_constant_label_produces_no_splits():
    x, _, sizes = generate_samples(2, [70, 110])
    forests, _ = boosting.fit(x, np.repeat([0.1, 0.0], sizes), sizes, Boosting())
    assert [boosting.split_counts(forest, 4).sum() for forest in forests] == [0, 0]


def test_splits_between_adjacent_doubles():
    x = np.repeat([[np.nextafter(1, 0), 1]], 20, axis=1)
    y = np.repeat([0.0, 1.0], 20)
    sizes = np.array([40])
    assert boosting.predict(
        boosting.fit(x, y, sizes, Boosting())[0], x, sizes
    ) == pytest.approx(y, abs=1e-3)


def test_long_series_respects_max_leaves():
    x, y, sizes = generate_samples(3, [2000, 50])
    forests, residuals = boosting.fit(x, y, sizes, Boosting(trees=3))
    assert boosting.split_counts(forests[0], 4).sum() == 3 * 30
    assert boosting.predict(forests, x, sizes) == pytest.approx(y - residuals)


@pytest.mark.parametrize("sizes", [[1], [130] * 1000, [5, 90_000, 5]])
def test_chunks_cover_every_series_once(sizes):
    indices = np.arange(len(sizes))
    assert np.array_equal(
        np.concatenate(
            [indices[chunk] for chunk in batches.iter_chunk_slices(np.array(sizes))]
        ),
        indices,
    )


def test_very_long_series_gets_its_own_chunk():
    assert list(batches.iter_chunk_slices(np.array([5, 5, 9000, 5]))) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


def test_rejects_invalid_max_leaves():
    with pytest.raises(ValueError, match="max_leaves"):
        Boosting(max_leaves=300)


@pytest.mark.parametrize("labels", ["smooth", "coarse", "outliers"])
@pytest.mark.parametrize(
    "min_rows, sizes", [(20, [128, 40, 97, 41]), (20, [255, 256, 339]), (1, [2, 9, 16])]
)
def test_short_series_fast_path_matches_level_wise_growth(
    monkeypatch, labels, min_rows, sizes
):
    x, y, sizes = generate_samples(4, sizes * 3)
    x[0, ::17] = np.nan
    y = {"smooth": y, "coarse": np.round(y), "outliers": np.where(y > 4, 1e9, y)}[
        labels
    ]
    config = Boosting(trees=12, min_leaf_rows=min_rows)
    x_test = generate_samples(5, sizes)[0]
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "_grow", None)
        forests, residuals = boosting.fit(x, y, sizes, config)
    monkeypatch.setattr(boosting, "FEW_LEAVES", 0)
    expected_forests, expected_residuals = boosting.fit(x, y, sizes, config)
    assert np.array_equal(residuals, expected_residuals)
    assert np.array_equal(
        boosting.predict(forests, x_test, sizes),
        boosting.predict(expected_forests, x_test, sizes),
    )
    for forest, expected_forest in zip(forests, expected_forests):
        assert np.array_equal(
            boosting.split_counts(forest, 4), boosting.split_counts(expected_forest, 4)
        )


def test_predicts_mean_when_all_features_are_constant():
    x = np.ones((2, 50))
    y = np.arange(50.0)
    sizes = np.array([50])
    assert boosting.predict(
        boosting.fit(x, y, sizes, Boosting())[0], x, sizes
    ) == pytest.approx(24.5)


def test_constant_leaf_is_searched_for_splits_only_once(monkeypatch):
    x = np.repeat([[0.0, 1.0]], 50, axis=1)
    y = np.repeat([1.0, 3.0], 50)
    sizes = np.array([100])
    monkeypatch.setattr(boosting, "_best_cuts", None)
    forests, residuals = boosting.fit(x, y, sizes, Boosting(trees=5))
    assert boosting.split_counts(forests[0], 1).tolist() == [5]
    assert residuals == pytest.approx((y - 2) * 0.9**5)


def test_block_lanes_use_eight_bytes_per_element():
    sizes = np.full(boosting.BLOCK_ROWS // 124, 124)
    values = np.random.default_rng(6).normal(size=(len(sizes), 2, 124))
    lanes = Lanes.of(values.argsort(), np.sort(values), sizes, 20)
    arrays = [array for array in vars(lanes).values() if np.ndim(array) == 2]
    assert sum(array.itemsize for array in arrays) == 8


@pytest.mark.parametrize(
    "min_rows, longest", [(2, 22), (2, 23), (11, 22), (25, 362), (25, 363), (181, 362)]
)
def test_narrow_count_dtypes_give_same_models_at_overflow_boundaries(
    monkeypatch, min_rows, longest
):
    x, y, sizes = generate_samples(7, [longest, 2 * min_rows, longest])
    config = Boosting(trees=12, min_leaf_rows=min_rows)
    _, residuals = boosting.fit(x, y, sizes, config)
    monkeypatch.setattr(boosting, "FEW_LEAVES", 0)
    assert np.array_equal(residuals, boosting.fit(x, y, sizes, config)[1])


def test_split_search_is_batched_across_blocks_without_changing_models(monkeypatch):
    x, y, sizes = generate_samples(8, [124] * 900 + [40, 57, 83, 101] * 50)
    x[:, : 124 * 300] = 1
    config = Boosting(trees=3)
    search_calls = []
    original_search = Lanes.clear_cuts
    monkeypatch.setattr(
        Lanes,
        "clear_cuts",
        lambda *args: search_calls.append(1) or original_search(*args),
    )
    _, residuals = boosting.fit(x, y, sizes, config)
    assert len(search_calls) <= config.trees * (124 // config.min_leaf_rows - 1)
    monkeypatch.setattr(boosting, "FEW_LEAVES", 0)
    assert np.array_equal(residuals, boosting.fit(x, y, sizes, config)[1])


@pytest.mark.parametrize("held_out", [[], [0, 5, 123, 126, 500, 501]])
def test_fit_chunk_calls_predict_only_for_unlabeled_rows(monkeypatch, held_out):
    x, y, sizes = generate_samples(9, [124, 8, 61, 700])
    x[0, ::17], x[0, 1::19], y[held_out] = np.nan, np.inf, np.nan
    config = Boosting(trees=6)
    train_mask = ~np.isnan(y)
    scored_sizes = []
    original_predict = boosting.predict
    forests, _ = boosting.fit(
        x[:, train_mask],
        y[train_mask],
        np.array([train_mask[rows].sum() for rows in make_group_slices(sizes)]),
        config,
    )
    features = pa.StructArray.from_arrays(
        [batches.to_lists(values, sizes) for values in x], list("abcd")
    )
    monkeypatch.setattr(
        boosting,
        "predict",
        lambda *args: scored_sizes.extend(args[2]) or original_predict(*args),
    )
    fitted = grouped._fit_chunk(
        batches.to_lists(y, sizes), features, config, predict=True
    )
    assert np.array_equal(
        batches.values(fitted.field("predictions")), original_predict(forests, x, sizes)
    )
    assert sum(scored_sizes) == len(held_out)


def measure_peak_memory(func, *args):
    """Call `func` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_scoring_many_models_does_not_copy_all_trees_at_once():
    x, y, sizes = generate_samples(10, [124, 8, 61])
    forests = boosting.fit(x, y, sizes, Boosting())[0]
    test_sizes = np.array([2, 0, 1])
    predictions, peak_bytes = measure_peak_memory(
        boosting.predict,
        forests * 1000,
        np.tile(x[:, :3], 1000),
        np.tile(test_sizes, 1000),
    )
    assert np.array_equal(
        predictions, np.tile(boosting.predict(forests, x[:, :3], test_sizes), 1000)
    )
    assert peak_bytes < sum(forest.nbytes for forest in forests * 1000) / 4


def test_models_are_encoded_in_storage_format_with_a_single_copy():
    forests = boosting.fit(*generate_samples(11, [124, 8, 61]), Boosting())[0] * 100
    grouped.encode_forests(forests[:1])
    encoded, peak_bytes = measure_peak_memory(grouped.encode_forests, forests)
    assert encoded.equals(pa.array([forest.tobytes() for forest in forests]))
    assert peak_bytes < 1.1 * encoded.nbytes
    assert all(
        map(
            np.array_equal,
            grouped.decode_forests(encoded, pa.array([100] * len(forests))),
            forests,
        )
    )
