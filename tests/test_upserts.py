"""Test merge-on-read upserts and that streaming jobs write only the rows each trigger changes."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import (
    append_rows,
    make_change,
    list_parquet_files,
    make_dataframe,
    records,
    sending,
    collect_sorted_tuples,
)
from tillhouse.schemas import RECEIVED_EVENTS
from tillhouse.sources import keyed
from tillhouse.sources.datasets import CHANGES, STORE_LIST, TILL_EVENTS
from tillhouse.sources.keyed import MergeOnReadTable
from tillhouse.sources.tables import partition_by_id_range
from tillhouse.streaming.consumer import KpiConsumer
from tillhouse.streaming.customers import announce_milestones, track_sessions
from tillhouse.streaming.kpis import (
    KPI_COUNTRY,
    maintain_category_dashboard,
    maintain_top_categories,
)
from tillhouse.streaming.loading import feed_silver, track_corrections
from tillhouse.streaming.messages import encode_events, publish, sales_topic
from tillhouse.streaming.runner import StreamRunner
from tillhouse.streaming.stores import monitor_revenue_spikes

KEY_VALUE_SCHEMA = "k long, v string"


def spikes(events, runner):
    return monitor_revenue_spikes(
        events,
        make_dataframe(
            events.sparkSession, STORE_LIST.schema, [("N1", "Norte", "Centro")]
        ),
        runner,
    )


# Job name -> (start function, maximum rows written for one additional input row).
STREAMING_JOBS = {
    "milestones": (announce_milestones, 1),
    "sessions": (track_sessions, 1),
    "silver": (feed_silver, 1),
    "corrections": (track_corrections, 1),
    "dashboard": (maintain_category_dashboard, 6),
    "spikes": (spikes, 12),
    "countries": (
        lambda events, runner: KPI_COUNTRY.maintain(encode_events(events), runner),
        3,
    ),
    "leaders": (
        lambda events, runner: maintain_top_categories(encode_events(events), runner),
        6,
    ),
}


def count_parquet_rows(files):
    return sum(pq.read_metadata(path).num_rows for path, _ in files)


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_upsert_replaces_rows_without_rewriting_existing_files(spark, warehouse):
    table = MergeOnReadTable(
        warehouse, "t", ["k"], partition_by_id_range("k", ids_per_range=10)
    )
    table.upsert(
        make_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b"), (11, "c")])
    )
    files_before = list_parquet_files(Path(table.location()))
    for _ in range(2):
        table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, [(2, None), (3, "d")]))
        assert collect_sorted_tuples(table.read()) == [
            (1, "a"),
            (2, None),
            (3, "d"),
            (11, "c"),
        ]
    assert list_parquet_files(Path(table.location())) > files_before
    matched_df = table.matching(make_dataframe(spark, "k long", [(2,), (25,)]), ["k"])
    assert collect_sorted_tuples(matched_df) == [
        (2, None)
    ] and "IN (0,2)" in get_optimized_plan(matched_df).replace("(2,0)", "(0,2)")


def test_merges_and_replayed_revisions_preserve_current_and_previous_snapshots(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "_REVISIONS_PER_MERGE", 2)
    table, rng, expected = (
        MergeOnReadTable(
            warehouse, "t", ["k"], partition_by_id_range("k", ids_per_range=4)
        ),
        Random(0),
        {},
    )
    for revision in range(9):
        rows = [
            (key, f"v{revision}", rng.random() < 0.25)
            for key in rng.sample(range(6), 4)
        ]
        for _ in range(1 if revision % 4 else 2):
            table.upsert(
                make_dataframe(spark, f"{KEY_VALUE_SCHEMA}, gone boolean", rows),
                revision,
                deleted="gone",
            )
        assert dict(collect_sorted_tuples(table.read(before=revision))) == expected
        expected = {
            k: v
            for k, v in (
                expected | {k: not is_deleted and v for k, v, is_deleted in rows}
            ).items()
            if v
        }
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert count_parquet_rows(list_parquet_files(Path(table.location()))) <= 6 * 3 + 4


@pytest.mark.concurrent
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_single_new_row_has_bounded_write_amplification(spark, tmp_path_factory, name):
    (start_job, max_rows_written), folder = STREAMING_JOBS[
        name
    ], tmp_path_factory.mktemp(name)
    runner = StreamRunner.once(spark, str(folder / "out"))
    if name == "corrections":
        dataset = CHANGES
        batches = [[make_change(n, n) for n in range(500)], [make_change(500, 250, 1)]]
    else:
        history = [sending(n, 30 * n, id_cliente=n) for n in range(500)]
        dataset = TILL_EVENTS
        batches = [history, [sending(500, 7501, id_cliente=250)]]
    for batch in batches:
        files_before = list_parquet_files(folder / "out")
        start_job(
            dataset.stream(spark, append_rows(folder, dataset, batch)), runner
        ).result()
    assert (
        count_parquet_rows(files_before) >= 250
        and 0
        < count_parquet_rows(list_parquet_files(folder / "out") - files_before)
        <= max_rows_written
    )


def test_late_event_merges_two_sessions_without_streaming_state(
    spark, runner, tmp_path
):
    for batch in (
        [sending(1, 0), sending(2, 600), sending(3, 901)],
        [sending(4, 300), sending(5, -300)],
    ):
        live_table = track_sessions(
            TILL_EVENTS.stream(spark, append_rows(tmp_path, TILL_EVENTS, batch)), runner
        )
        sessions = collect_sorted_tuples(live_table.result(), "eventos", "ingresos_gtq")
    assert (
        sessions == [(1, 20.0), (4, 80.0)]
        and not live_table.query.lastProgress.stateOperators
    )


def test_monitor_prunes_date_partitions_no_longer_displayed(spark, runner):
    topic = sales_topic(runner.warehouse)
    consumer = KpiConsumer(runner)
    publish(
        make_dataframe(
            spark,
            RECEIVED_EVENTS,
            [sending(0, -86400), *(sending(n, 10 * n) for n in range(1, 20))],
        ),
        topic,
    )
    consumer.run(topic.subscribe(runner.warehouse), monitor=True)
    displayed_rows = records(consumer.board(KPI_COUNTRY))
    # Corrupt the previous day's partition so that any attempt to read it fails.
    corrupt_files = list(
        Path(runner.warehouse.root.path).rglob("dia=2025-03-31/*.parquet")
    )
    for path in corrupt_files:
        path.write_text("rubbish")
    consumer.show()
    assert corrupt_files and records(consumer.board(KPI_COUNTRY)) == displayed_rows
