"""Tests that the Viterbi encoder produces the same token IDs as the SentencePiece library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from panelcast.llm import pieces
from panelcast.llm.piece_model import DEFAULT_MODEL_FILE, load_model
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


def write_modified_model(output_dir, modify):
    proto = sentencepiece_model_pb2.ModelProto.FromString(TOKENIZER_PATH.read_bytes())
    modify(proto)
    (output_dir / "altered.model").write_bytes(proto.SerializeToString())
    return output_dir / "altered.model"


@pytest.fixture(scope="module", params=["byte-pair", "unigram"])
def encoders(request, tmp_path_factory):
    def to_unigram(proto):
        """Convert to a unigram model with the same vocabulary and synthetic log-probabilities that sum exactly in float32."""
        rng, proto.trainer_spec.model_type = (
            random.Random(0),
            proto.trainer_spec.UNIGRAM,
        )
        for piece in proto.pieces:
            piece.score = -rng.randint(4, 20) * (piece.type == piece.NORMAL)

    path = (
        TOKENIZER_PATH
        if request.param == "byte-pair"
        else write_modified_model(tmp_path_factory.mktemp("model"), to_unigram)
    )
    return load_model(path), SentencePieceProcessor(model_file=str(path))


def assert_same_ids(encoders, texts):
    model, reference = encoders
    ids = pieces.encode_batch(model, pa.array(texts, pa.string()))
    assert ids.to_arrow().to_pylist() == reference.encode(texts)
    assert pieces.decode_batch(model, ids) == [text.replace("▁", " ") for text in texts]


def test_matches_sentencepiece_on_prose_repeats_and_random_tokens(encoders):
    rng, reference = random.Random(16), encoders[1]
    vocabulary = [
        reference.id_to_piece(token_id) for token_id in range(259, len(reference))
    ]
    texts = [
        "".join(rng.choices(vocabulary[:limit], k=30))
        for limit in (100, 2000, None)
        for _ in range(500)
    ]
    texts += [
        unit * count + "x"
        for unit in (" ", "a", "=", "ab", "\r\n", ". ")
        for count in (*range(70), 3000)
    ]
    assert_same_ids(
        encoders, [*texts, *vocabulary, generate_text(rng, 5000), "", " ", "end "]
    )


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text() | st.text(" \tethin-▁é"), min_size=1, max_size=8))
def test_matches_sentencepiece_on_arbitrary_text(encoders, texts):
    assert_same_ids(encoders, texts)


def test_dataframe_encode_decode_round_trip(spark, encoders):
    model = encoders[0]
    docs = with_conflicting_columns(make_df(spark, make_edge_case_rows()))
    encoded = pieces.encode(docs, model, verify=True).withColumnRenamed(
        "text", "original"
    )
    rows = pieces.decode(encoded, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        row.text == (row.original or "")
        and row.round_trip
        and row.n_tokens == len(row.ids)
        for row in rows
    )
    assert pieces.decode(pieces.encode(make_df(spark, []), model), model).count() == 0


def test_decode_handles_null_special_and_invalid_ids(spark, encoders):
    ids_df = make_df(
        spark,
        list(enumerate([None, [], [1, 2], [None, -1, 10**6], [258]])),
        "doc_id long, ids array<int>",
    )
    texts = [
        row.text
        for row in pieces.decode(ids_df, encoders[0]).orderBy("doc_id").collect()
    ]
    assert texts == [None, "", "", "⁇  ⁇  ⁇ ", "�"]


def test_load_model_rejects_lossy_normalization(tmp_path):
    with pytest.raises(ValueError, match="normalises"):
        load_model(
            write_modified_model(
                tmp_path,
                lambda proto: setattr(
                    proto.normalizer_spec, "remove_extra_whitespaces", True
                ),
            )
        )
