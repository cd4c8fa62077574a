"""Tests for CSV I/O, the run store, keyed tables and the checkpoint directory. The malformed files are synthetic."""

import csv
import gzip
import io
import itertools
import random
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from panelcast.operators.cleaning import get_latest_rows, cast_demand_columns
from panelcast.schema import MissingColumnsError
from panelcast.sources import csv_files, exports, folders, uploads
from panelcast.sources.runs import RunStore
from panelcast.sources.tables import Tables
from tests.awkward_tables import HEADER, EDGE_CASE_CODES, UPLOADS
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    query_definition_rows,
    session_options,
    stop,
)

PAIR_DDL = "key bigint, text string"


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), PAIR_DDL)


def make_failing_df(spark):
    return spark.range(10).selectExpr(
        "id as key", "if(id = 9, raise_error('lost'), 'x') as text"
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        *EDGE_CASE_CODES,
        None,
        "",
        "\n",
        ",",
        "a\x00b",
        "\\N",
        'end"',
        '"start',
        "\ufeffmark",
        "x" * 50_000,
    ]
    texts += map("".join, itertools.product('a ,"\\\r\n\x00', repeat=4))
    rows = [
        (text, 0.1 + i * 1e15, date(1 + i, 1, 1), None, text)
        for i, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        [*rows, (None,) * 5], "a string, b double, c date, d boolean, e string"
    ).coalesce(2)
    csv_files.write_csv(df, str(tmp_path / "table"))
    assert set(
        csv_files.read_csv_strict(spark, str(tmp_path / "table"), df.schema).collect()
    ) == set(df.collect())

    csv_files.append_raw_csv(df, str(tmp_path / "raw"))
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path / "raw"), df.schema.toDDL()), df
    )


def test_unclosed_quote_affects_only_its_own_field(spark, tmp_path):
    counts = ['"84' if i in (10, 500) else "5" for i in range(1000)]
    lines = [
        f"2024-06-10,code {i},{count},412,150,1,0" for i, count in enumerate(counts)
    ]
    (tmp_path / "data.csv").write_text("\n".join([HEADER, *lines]))
    typed_df = cast_demand_columns(exports.Export(spark, str(tmp_path)).feed)
    assert_same_rows(
        typed_df.select("line_id", "box_type", "box_orders", "weekly_subscribers"),
        [
            (i, f"code {i}", 5.0 if count == "5" else None, 412.0)
            for i, count in enumerate(counts)
        ],
    )


@pytest.mark.parametrize("first_lines, second_lines", [(1, 400), (400, 1), (400, 700)])
def test_later_file_takes_precedence_regardless_of_size(
    spark, tmp_path, first_lines, second_lines
):
    for name, num_lines, last_count in (
        ("1_first.csv", first_lines, 10),
        ("2_correction.csv", second_lines, 99),
    ):
        counts = [*range(num_lines - 1), last_count]
        (tmp_path / name).write_text(
            "\n".join([HEADER, *(f"2024-06-10,A,{count},1,1,0,0" for count in counts)])
        )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        (row,) = get_latest_rows(
            cast_demand_columns(exports.Export(spark, str(tmp_path)).feed)
        ).collect()
    assert (row.line_id, row.box_orders) == (first_lines + second_lines - 1, 99)


def test_header_detection_does_not_scan_entire_file(spark, tmp_path):
    compressed = gzip.compress(b"key,text\n" + b"1,a\n" * 20_000_000, 1)
    (tmp_path / "cut-short.csv.gz").write_bytes(compressed[:-100])
    assert csv_files.read_csv(spark, str(tmp_path), PAIR_DDL).first() == (1, "a")


def test_strict_read_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "part.csv").write_text("week,orders\n2024-06-10,1\n2024-06-1x,2\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        csv_files.read_csv_strict(
            spark, str(tmp_path), "week date, orders double"
        ).collect()


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("key,text\n1,a\nbad,b\n")
    (tmp_path / "turned [copy] 100%.csv").write_bytes(
        b'\xef\xbb\xbf"text",other,key\r\nc,x,3\r\nd\r\ne,x,5,more\r\n'
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"\ntext,key\nf,6\n"))
    (tmp_path / "empty.csv").write_text("")
    expected = [(1, "a"), (None, "b"), (3, "c"), (None, "d"), (5, "e"), (6, "f")]
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path), PAIR_DDL), expected)


def test_only_multiline_csv_is_read_as_single_partition(spark, tmp_path):
    for name, text in (("flat", 'say "hi", ok'), ("broken", "two\nlines")):
        rows = [(key, text) for key in range(1000)]
        csv_files.append_raw_csv(pairs(spark, *rows).coalesce(1), str(tmp_path / name))
        with session_options(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
            df = csv_files.read_csv(spark, str(tmp_path / name), PAIR_DDL)
            assert_same_rows(df, rows)
            assert (df.rdd.getNumPartitions() == 1) == (name == "broken")


def test_missing_columns_error_reports_file_and_columns(spark, tmp_path):
    (tmp_path / "good.csv").write_text("key,text,more\n1,a,b\n")
    (tmp_path / "bad.csv").write_text("text,Key\na,1\n")
    with pytest.raises(
        MissingColumnsError, match="bad.csv lacks required columns: key, more"
    ):
        csv_files.read_csv(spark, str(tmp_path), f"{PAIR_DDL}, more string")


def test_single_market_line_ids_follow_file_order(spark, tmp_path):
    (tmp_path / "data.csv").write_text(
        f"{HEADER}\n2024-06-10,A,1O0,412,150.0,True,0\n2024-06-10,A,7,412.0,,False,1\n"
    )
    typed_df = cast_demand_columns(
        exports.Export(spark, str(tmp_path / "data.csv")).feed
    ).drop("week", "sent_week")
    assert_same_rows(
        typed_df,
        [
            (0, 1, "A", 100.0, 412.0, 150.0, True, False),
            (1, 1, "A", 7.0, 412.0, None, False, True),
        ],
    )


def test_upload_folder_matches_upload_table(spark, awkward, tmp_path):
    for i, text in enumerate(UPLOADS):
        (tmp_path / f"{i}.csv").write_bytes((text or "").encode())
    typed_df = cast_demand_columns(
        uploads.parse_uploaded_rows(uploads.read_upload_folder(spark, str(tmp_path)))
    )
    expected = [
        tuple(row.values())[2:]
        for row in query_definition_rows("read_uploaded_files", awkward)
    ]
    assert_same_rows(typed_df.drop("file_name", "sent_week"), expected)


def test_upload_parser_round_trips_csv_writer_output(spark):
    rng, files, expected = random.Random(0), [], []
    for upload_id in range(100):
        header, buffer = rng.sample(["x", "y", "a, b", 'c"'], 4), io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        field_counts = (rng.randint(2, 6) for _ in range(20))
        rows = [
            [
                "".join(rng.choices('a ,"\\é\u2028', k=rng.randrange(4)))
                for _ in range(n)
            ]
            for n in field_counts
        ]
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerows([header, *rows])
        files.append((upload_id, buffer.getvalue()))
        expected += [
            (upload_id, *(dict(zip(header, row)).get(name) or None for name in "xy"))
            for row in rows
        ]
    uploads_df = spark.createDataFrame(files, "upload_id bigint, csv_text string")
    assert_same_rows(uploads.parse_uploaded_rows(uploads_df, ["x", "y"]), expected)


def test_feed_batches_contain_every_row_exactly_once(spark, awkward):
    feed = Tables(spark, awkward)["demand_feed"]
    batches = [batch.collect() for batch in exports.split_feed_into_batches(feed, 3)]
    assert all(batches)
    assert_same_rows([row for batch in batches for row in batch], feed)


def publish(store, run_name, df, table_name="result"):
    with store.begin(run_name) as attempt:
        attempt.save(df, table_name)


def test_rerun_replaces_only_its_own_run(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    for run_name, text in (("001", "old"), ("002", "other"), ("001", "new")):
        publish(store, run_name, pairs(spark, (1, text)))
    assert_same_rows(store.read("001", "result"), [(1, "new")])
    assert_same_rows(store.read("002", "result"), [(1, "other")])
    assert [Path(path).name for path in store.superseded("001")] == ["attempt-0001"]


def test_latest_run_is_lexicographically_last_with_committed_table(spark, tmp_path):
    store = RunStore(spark, str(tmp_path / "runs"))
    assert store.latest_run("result") is None
    for run_name in ("9", "010", "10"):
        publish(store, run_name, pairs(spark))
    publish(store, "99", pairs(spark), "something_else")
    with pytest.raises(Exception, match="lost"):
        publish(store, "999", make_failing_df(spark))
    assert store.latest_run("result") == "9"
    with pytest.raises(FileNotFoundError):
        store.read("999", "result")


def test_failed_rerun_preserves_published_run_and_can_be_resumed(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    publish(store, "001", pairs(spark, (1, "old")))
    with pytest.raises(Exception, match="lost"), store.begin("001") as attempt:
        attempt.keep(pairs(spark, (1, "new")), "step")
        attempt.save(make_failing_df(spark), "result")
    assert_same_rows(store.read("001", "result"), [(1, "old")])

    with store.begin("001", resume=True) as attempt:
        attempt.save(attempt.keep(stop, "step"), "result")
    assert_same_rows(store.read("001", "result"), [(1, "new")])
    with pytest.raises(SimulatedJobFailure), store.begin("001", resume=True) as attempt:
        attempt.keep(stop, "step")


def test_resume_requires_matching_settings(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    with pytest.raises(SimulatedJobFailure), store.begin(
        "001", input="a", settings="b"
    ):
        stop()
    with pytest.raises(ValueError, match="other settings"):
        store.begin("001", resume=True, input="a", settings="c")
    with store.begin("001", input="a", settings="c") as attempt:
        attempt.save(pairs(spark), "result")
    assert store.tables("001") == ["result"]


def test_run_name_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="run name"):
        RunStore(spark, str(tmp_path)).begin("x/../../y")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = folders.materialize(pairs(spark, (1, "a")), "example")
    assert all(
        spark.conf.get(folders.CHECKPOINT_DIR_KEY) in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR_KEY):
        folders.create_scratch_folder(session, "example")
