"""Pipeline tests on a small corpus with one injected case per stage. The toxic term is a made-up word."""

import random

import corpus_pipeline
from panelcast.llm import pieces
from panelcast.llm.piece_model import load_model
from panelcast.sources.folders import materialize
from tests.llm.corpus import (
    bag,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def write_tables(spark, output_dir, documents, labels, benchmark_items):
    with_conflicting_columns(make_df(spark, documents)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(17)
    clean = [(doc_id, generate_text(rng, 80)) for doc_id in range(100)]
    benchmark_text = generate_text(rng, 30)
    toxic = [
        (doc_id, f"{generate_text(rng, 30)} wugwump {generate_text(rng, 30)}")
        for doc_id in range(100, 120)
    ]
    injected = [
        (200, "B" + clean[0][1]),
        (201, "b" + clean[0][1]),
        (202, clean[1][1] + " more"),
    ]
    injected.append((203, f"{generate_text(rng, 50)} {benchmark_text}"))
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(0, 120, 2)]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean[1:] + toxic + injected + make_edge_case_rows(),
        labels,
        [(1, benchmark_text), (2, None)],
    )
    expected_dropped_ids = {
        "toxicity": range(100, 120),
        "exact_dedup": [200, 9001, 9004, None],
        "jaccard_join": [202],
        "decontamination": [203],
    }

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == before.dtypes and not bag(docs.collect()) - bag(
            before.collect()
        )
        assert bag(before.exceptAll(docs).select("doc_id").collect()) == bag(
            zip(expected_dropped_ids[name])
        )

    encoded = corpus_pipeline.tokenize(spark, docs, data_dir)
    decoded = pieces.decode(encoded, load_model()).where("round_trip")
    assert bag(decoded.select("doc_id", "text").collect()) == bag(
        docs.select("doc_id", "text").collect()
    )


def test_empty_input(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert result.count() == 0 and "ids" in result.columns
