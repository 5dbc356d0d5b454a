"""Streaming jobs give the same results with late or duplicate rows and after a mid-batch failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from mapfolio.sources.store import Table
from mapfolio.streaming import exports, layers, runner
from tests.support.inputs import (
    at,
    block,
    make_delivery_record,
    make_listing_record,
    table,
)
from tests.support.pdf import make_pdf

PAGE = make_pdf(b"page")


@pytest.fixture
def play(spark, tmp_path, monkeypatch):
    """Run a job on two micro-batches, fail it after the second is applied, then restart it."""
    batch_ids_to_fail = [1]

    def start_failing_stream(stream_df, target, apply, every):
        def apply_and_fail_once(batch_df, batch_id):
            apply(batch_df, batch_id)
            if batch_id in batch_ids_to_fail:
                raise InterruptedError(batch_ids_to_fail.pop())

        return runner.start_stream(stream_df, target, apply_and_fail_once, every)

    def run_with_restart(
        table_name: str, start_job, first_batch: list[dict], second_batch: list[dict]
    ) -> None:
        source_dir = Path(tmp_path, f"{table_name}.parquet")
        source_dir.mkdir()
        pq.write_table(
            table(spark, table_name, first_batch).toArrow(), source_dir / "first"
        )
        start_job(
            runner.stream_table(spark, str(tmp_path), table_name)
        ).awaitTermination()
        pq.write_table(
            table(spark, table_name, second_batch).toArrow(), source_dir / "second"
        )
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            start_job(
                runner.stream_table(spark, str(tmp_path), table_name)
            ).awaitTermination()
        start_job(
            runner.stream_table(spark, str(tmp_path), table_name)
        ).awaitTermination()

    for module in (exports, layers):
        monkeypatch.setattr(module, "start_stream", start_failing_stream)
    return run_with_restart


def values(df, *columns: str) -> list[tuple]:
    return sorted(
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    )


def test_older_delivery_does_not_overwrite_newer(spark, play, target):
    square = [[block(0, 0, 1, 1)]]
    first_batch = [
        make_delivery_record(1, "a", square, 5),
        make_delivery_record(2, "b", square, 1),
        make_delivery_record(3, None, square),
    ]
    second_batch = [
        *first_batch,
        make_delivery_record(4, "a", square, 2),
        make_delivery_record(5, "b", square, 1),
    ]
    second_batch.append(make_delivery_record(6, "c", []))
    play(
        "feature_deliveries",
        lambda stream_df: layers.start_import_stream(stream_df, target),
        first_batch,
        second_batch,
    )
    imported_df = layers.read_imported_layer(spark, target)
    assert values(imported_df, "commune_code", "record_id", "versions") == [
        ("a", 1, 2),
        ("b", 5, 2),
    ]
    quarantine_df = Table(spark, f"{target}/quarantine").read()
    assert values(quarantine_df, "record_id", "reason") == [
        (3, "no_code"),
        (6, "no_polygon"),
    ]


def test_late_files_are_counted_once_in_their_hourly_window(spark, play, target):
    first_batch = [
        make_listing_record(1, "a_1.pdf", PAGE, 0),
        make_listing_record(2, "a_2.pdf", None, 60, listed_at=at(120)),
    ]
    late_records = [
        make_listing_record(3, "a_3.pdf", b"x", 59, listed_at=at(999)),
        make_listing_record(4, "b.pdf", PAGE, 1),
    ]
    second_batch = [
        *first_batch,
        *late_records,
        make_listing_record(5, "_1.pdf", PAGE, 61),
        make_listing_record(6, "c_1.PDF", PAGE, 2),
    ]
    play(
        "page_files",
        lambda stream_df: exports.start_progress_stream(stream_df, target),
        first_batch,
        second_batch,
    )
    assert values(exports.read_progress(spark, target)) == [
        ("/maps", at(0), 3, 2 * len(PAGE) + 1, 1, 1, 1),
        ("/maps", at(60), 2, len(PAGE), 1, 0, 2),
    ]


def test_late_file_merges_two_export_runs(spark, play, target):
    files = [
        make_listing_record(n, "a.pdf", b"x", minute)
        for n, minute in enumerate((0, 20, 30.001, 10, 5))
    ]
    play(
        "page_files",
        lambda stream_df: exports.start_runs_stream(stream_df, target),
        files[:3],
        files[2:],
    )
    assert values(exports.read_runs(spark, target)) == [
        ("/maps", at(0), at(20), 4, 4),
        ("/maps", at(30.001), at(30.001), 1, 1),
    ]


def test_duplicates_are_dropped_before_stateful_operator(spark, tmp_path, target):
    files = [make_listing_record(0, "a.pdf", b"x")] * 3000 + [
        make_listing_record(1, "a.pdf", b"x", 5)
    ]
    pq.write_table(
        table(spark, "page_files", files).toArrow(), tmp_path / "page_files.parquet"
    )
    query = exports.start_runs_stream(
        runner.stream_table(spark, str(tmp_path), "page_files"), target
    )
    query.awaitTermination()
    assert values(exports.read_runs(spark, target)) == [("/maps", at(0), at(5), 2, 2)]
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] == 0


def test_emits_one_notification_per_complete_bundle(spark, play, target):
    expected_files = [
        ("/maps", f"{page}.pdf", page[0]) for page in "a_1 b_1 b_2 c_1 c_2 d_1".split()
    ]
    expected_files_df = spark.createDataFrame(
        expected_files, "folder string, file_name string, perimeter_id string"
    )
    first_batch = [
        make_listing_record(n, f"{code}_1.pdf", PAGE, 10)
        for n, code in enumerate("abcx")
    ]
    second_batch = [
        make_listing_record(5, "a_1.pdf", PAGE, 3),
        make_listing_record(6, "b_2.pdf", PAGE, 20),
        *first_batch,
    ]
    second_batch += [
        make_listing_record(7, "c_2.pdf", PAGE[:-1], 30),
        make_listing_record(8, "b_1.pdf", None, 40),
    ]
    play(
        "page_files",
        lambda stream_df: exports.start_readiness_stream(
            stream_df, expected_files_df, target
        ),
        first_batch,
        second_batch,
    )
    assert values(exports.read_readiness(spark, target)) == [
        ("/maps", "a", 1, 1, True, at(3)),
        ("/maps", "b", 2, 2, True, at(20)),
        ("/maps", "c", 2, 1, False, None),
    ]
    assert values(Table(spark, f"{target}/notices").read(), "perimeter_id") == [
        ("a",),
        ("b",),
    ]
