"""Test behavior across micro-batches: restarts, replays, late data and query supervision."""

import json
import os
import signal
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col, expr, lit, spark_partition_id, year

from tests.support import (
    append_rows,
    assert_matches_sql,
    seconds_after_noon,
    list_parquet_files,
    make_dataframe,
    raw_sale,
    records,
    sending,
    settings,
    collect_sorted_tuples,
    write_sales_csv,
)
from tillhouse.registry import all_jobs, expected_sql
from tillhouse.schemas import EVENT_COLUMNS, EVENT_JSON, MESSAGES, RECEIVED_EVENTS
from tillhouse.sources.datasets import CHANGES, STORE_LIST, TILL_EVENTS, TOPIC_MESSAGES
from tillhouse.sources.replay import Replay
from tillhouse.sources.tables import partition_by_day
from tillhouse.streaming.consumer import KpiConsumer
from tillhouse.streaming.double_charges import (
    find_double_charges,
    stream_double_charges,
)
from tillhouse.streaming.kpis import (
    KPI_COUNTRY,
    KPI_GLOBAL,
    maintain_category_dashboard,
)
from tillhouse.streaming.lateness import (
    backfill_closed_windows,
    deduplicate_by_transaction_id,
    record_closed_windows,
    deduplicate_retries,
)
from tillhouse.streaming.loading import (
    ingest_landing_folder,
    ingest_summary,
    track_corrections,
)
from tillhouse.streaming.messages import (
    dead_letters,
    encode_events,
    filter_json_objects,
    parse_events,
    publish,
    publish_events,
    relay,
    sales_topic,
)
from tillhouse.streaming.runner import StreamRunner, count_dropped_late_rows
from tillhouse.streaming.stores import store_kpis_per_minute

ARRIVAL_ORDER = {
    TILL_EVENTS.name: ["recibido_ts", "id_envio"],
    TOPIC_MESSAGES.name: ["posicion"],
}


def delete_commits_from(batch_id: int, out_dir: Path) -> None:
    """Roll back the checkpoint to simulate a crash after a batch is written but before it is committed."""
    (checkpoint,) = (out_dir / "checkpoints").iterdir()
    for log_dir, first_deleted_id in (("commits", batch_id), ("offsets", batch_id + 1)):
        for entry in (checkpoint / log_dir).iterdir():
            if int(entry.name.removesuffix(".crc").lstrip(".")) >= first_deleted_id:
                entry.unlink()


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("name", "start", "feed", "delivery"),
    [
        ("stream_apply_corrections", track_corrections, CHANGES, "id_cambio div 80"),
        (
            "stream_kpi_upsert",
            maintain_category_dashboard,
            TILL_EVENTS,
            "id_envio div 150",
        ),
        ("stream_kpi_global", KPI_GLOBAL.maintain, TOPIC_MESSAGES, "particion"),
    ],
    ids=["corrections", "dashboard", "global"],
)
def test_batch_replay_and_idle_restart_are_idempotent(
    spark, tables, tmp_path_factory, name, start, feed, delivery
):
    runner = StreamRunner.once(spark, str(tmp_path_factory.mktemp(name)))
    replay = Replay(feed.read(spark, tables["awkward"]), expr(delivery))
    for batch_index, _ in enumerate(replay):
        start(replay.stream, runner).result()
        if batch_index == 1:
            delete_commits_from(1, Path(runner.warehouse.root.path))
    files = list_parquet_files(Path(runner.warehouse.root.path))
    assert_matches_sql(
        start(replay.stream, runner).result(), expected_sql(name), tables["awkward"]
    )
    assert list_parquet_files(Path(runner.warehouse.root.path)) == files


def test_messages_round_trip_in_any_time_zone(spark, tables):
    events = TILL_EVENTS.read(spark, tables["awkward"])
    with settings(spark, {"spark.sql.session.timeZone": "America/Guatemala"}):
        decoded = collect_sorted_tuples(
            parse_events(encode_events(events)), "id_envio", *EVENT_COLUMNS
        )
    assert decoded == collect_sorted_tuples(events, "id_envio", *EVENT_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.001", "awkward", "empty"])
def test_published_messages_are_plain_json_with_every_key(spark, tables, folder):
    events_by_id = {
        row["id_envio"]: row for row in records(TILL_EVENTS.read(spark, tables[folder]))
    }
    published = records(publish_events(spark, tables[folder]))
    assert sorted(row["id_envio"] for row in published) == sorted(events_by_id)
    for row in published:
        source, payload = events_by_id[row["id_envio"]], row.pop("valor")
        timestamp = source["evento_ts"] and source["evento_ts"].strftime(
            "%Y-%m-%dT%H:%M:%S.%fZ"
        )
        assert list(json.loads(payload).items()) == [
            (key, source.get(key, timestamp)) for key in EVENT_JSON.names
        ]
        assert "\\u" not in payload
        assert row.items() <= source.items()


def test_malformed_messages_are_dead_lettered_without_failing_the_job(spark):
    # Synthetic payloads: invalid UTF-8, excessive nesting, two objects in one message and numeric overflow.
    event = b'{"timestamp": "2025-04-01T12:00:00Z", "id_transaccion": 1, "total_gtq": 1e999}'
    payloads = [
        b"\xff\xfe\x00",
        b"[" * 5000,
        b'{"a":' * 5000,
        event + event,
        event + b"," + event,
        event,
    ]
    messages = make_dataframe(
        spark,
        MESSAGES,
        [(0, n, seconds_after_noon(0), payload) for n, payload in enumerate(payloads)],
    )
    assert collect_sorted_tuples(dead_letters(messages), "posicion", "motivo") == [
        (n, "malformed") for n in range(5)
    ]
    assert collect_sorted_tuples(
        KPI_GLOBAL.compute(parse_events(messages)), "ventana_inicio", "transacciones"
    ) == [(seconds_after_noon(s), 1) for s in (-20, -10, 0)]


def test_parser_rejects_json_envelope_injection(spark):
    # Synthetic payloads that try to close the parser's JSON envelope early, or close and reopen it.
    event = '{"timestamp":"2025-04-01T12:00:00Z","total_gtq":9}'
    suffixes = [
        '],"closed":true} rubbish',
        "]}",
        ",{}]}",
        '],"x":[',
        '],"x":[{}',
        ',{}],"x":[{}',
    ]
    suffixes.append(f'],"events":[{event}')
    messages = make_dataframe(
        spark,
        MESSAGES,
        [
            (0, n, seconds_after_noon(0), (event + suffix).encode())
            for n, suffix in enumerate(suffixes)
        ],
    )
    assert collect_sorted_tuples(dead_letters(messages), "motivo") == [
        ("malformed",)
    ] * len(suffixes)
    assert set(
        collect_sorted_tuples(parse_events(messages), "total_gtq", "evento_ts")
    ) == {(None, None)}


def test_parsing_mutated_messages_matches_strict_json_parser(spark):
    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    # Mutate a synthetic message at every position by truncating it, deleting a character or inserting one.
    valid_json = (
        '{"unidades": 2, "pais": "a\\"b, }", "caja": {"p": [1, {}]}, '
        '"sucursal": [{"x": 1}], "total_gtq": {"y": 1.5}}'
    )
    positions = range(len(valid_json) + 1)
    payloads = [valid_json[:n] for n in positions] + [
        valid_json[:n] + valid_json[n + 1 :] for n in positions
    ]
    payloads += [
        valid_json[:n] + char + valid_json[n:]
        for n in positions
        for char in '{}[]",:\\x\n0'
    ]
    messages = make_dataframe(
        spark,
        MESSAGES,
        [
            (0, n, seconds_after_noon(0), payload.encode())
            for n, payload in enumerate(payloads)
        ],
    )
    accepted_offsets = {
        n for (n,) in collect_sorted_tuples(filter_json_objects(messages), "posicion")
    }
    assert [
        payload
        for n, payload in enumerate(payloads)
        if (n in accepted_offsets) != is_json_object(payload)
    ] == []
    units_by_offset = dict(
        collect_sorted_tuples(parse_events(messages), "posicion", "unidades")
    )
    assert [
        payload
        for n, payload in enumerate(payloads)
        if units_by_offset[n]
        != (json.loads(payload).get("unidades") if is_json_object(payload) else None)
    ] == []


def test_consumer_can_start_before_publisher(spark, warehouse):
    topic = sales_topic(warehouse)
    live_table = KPI_GLOBAL.maintain(
        topic.subscribe(warehouse), StreamRunner(warehouse, timedelta(milliseconds=100))
    )
    try:
        assert (
            publish(
                make_dataframe(spark, RECEIVED_EVENTS, [sending(1, 5), sending(2, 10)]),
                topic,
            )
            == 2
        )
        live_table.query.processAllAvailable()
    finally:
        live_table.query.stop()
    assert collect_sorted_tuples(
        live_table.table.read(), "ventana_inicio", "transacciones"
    ) == [
        (seconds_after_noon(-20), 1),
        (seconds_after_noon(-10), 2),
        (seconds_after_noon(0), 2),
        (seconds_after_noon(10), 1),
    ]


def test_starting_at_latest_skips_backlog_only_on_first_run(spark, runner):
    topic = sales_topic(runner.warehouse)
    for ids in ([1, 2], [3, 4, 5]):
        publish(make_dataframe(spark, RECEIVED_EVENTS, map(sending, ids)), topic)
        consumed = runner.append(
            "leidos", topic.subscribe(runner.warehouse, "latest")
        ).result()
    assert collect_sorted_tuples(consumed, "posicion") == [(3,), (4,), (5,)]


def test_starting_at_latest_reads_all_new_messages_without_affecting_other_consumers(
    spark, runner
):
    topic = sales_topic(runner.warehouse)
    for ids in ([100, 101, 102], [1, 2, 3, 200]):
        publish(make_dataframe(spark, RECEIVED_EVENTS, map(sending, ids)), topic)
        consumed = runner.append(
            "nuevos", topic.subscribe(runner.warehouse, "latest")
        ).result()
    assert collect_sorted_tuples(consumed, "posicion") == [(1,), (2,), (3,), (200,)]
    assert (
        runner.append("todos", topic.subscribe(runner.warehouse)).result().count() == 7
    )
    assert (
        runner.append("otro", topic.subscribe(runner.warehouse, "latest", "otro"))
        .result()
        .isEmpty()
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "name",
    [
        "bronze_schema_evolution",
        "stream_publish_and_consume",
        "stream_restart_recovery",
        "stream_kpi_upsert",
        "stream_late_event_drop",
        "stream_apply_corrections",
    ],
)
def test_backfill_persists_tables_and_is_idempotent(
    spark, tables, tmp_path_factory, name
):
    out_dir = tmp_path_factory.mktemp(name)
    for _ in range(2):
        result = all_jobs()[name](spark, tables["awkward"], str(out_dir))
    assert_matches_sql(result, expected_sql(name), tables["awkward"])
    assert any(str(out_dir) in path for path in result.inputFiles())


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "name", ["stream_kpi_global", "stream_kpi_country", "stream_kpi_category"]
)
def test_kpis_are_sorted_by_window_then_descending_revenue(spark, tables, name):
    rows = records(all_jobs()[name](spark, tables["sf0.01"]))
    sort_keys = [
        (
            row["ventana_inicio"],
            row["ingresos_gtq"] is None,
            -(row["ingresos_gtq"] or 0),
        )
        for row in rows
    ]
    assert len(rows) > 1000 and sort_keys == sorted(sort_keys)


def test_late_event_counts_only_in_open_windows(spark, runner, tmp_path):
    dropped_count = 0
    for batch in ([sending(1, 5), sending(2, 40)], [sending(3, 6)], [sending(4, 1000)]):
        live_table = record_closed_windows(
            "w",
            TILL_EVENTS.stream(spark, append_rows(tmp_path, TILL_EVENTS, batch)),
            runner,
        )
        closed_windows = collect_sorted_tuples(
            live_table.result(), "ventana_inicio", "transacciones"
        )
        dropped_count += count_dropped_late_rows(live_table.query)
    assert closed_windows == [
        (seconds_after_noon(-20), 1),
        (seconds_after_noon(-10), 1),
        (seconds_after_noon(0), 2),
        (seconds_after_noon(20), 1),
        (seconds_after_noon(30), 1),
        (seconds_after_noon(40), 1),
    ]
    assert dropped_count == 2
    assert live_table.query.lastProgress.stateOperators[0].numRowsTotal == 3


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("name", "column", "offsets"),
    [
        ("stream_dedup_events", "evento_ts", [0]),
        ("stream_closed_windows", "ventana_inicio", [-20, -10, 0]),
        ("stream_late_event_drop", "ventana_inicio", [-20, -10, 0]),
    ],
)
def test_events_at_or_before_epoch_are_not_late_in_first_batch(
    spark, tmp_path_factory, name, column, offsets
):
    event_times = [
        datetime(*parts, tzinfo=UTC)
        for parts in ((1901, 1, 1), (1969, 12, 31, 18), (1970, 1, 1))
    ]
    events = [
        sending(event_id, evento_ts=ts)
        for event_id, ts in enumerate([*event_times, seconds_after_noon(0)])
    ]
    result = all_jobs()[name](
        spark, append_rows(tmp_path_factory.mktemp(name), TILL_EVENTS, events)
    )
    early_rows = result.where(year(column) < 2000)
    assert collect_sorted_tuples(early_rows, column) == [
        (ts + timedelta(seconds=offset),) for ts in event_times for offset in offsets
    ]


def test_backfill_counts_exactly_the_events_that_missed_a_window(spark, runner):
    next_hour_events = [
        sending(n, second, recibido_ts=seconds_after_noon(3600))
        for n, second in enumerate([-500, -500, 19.999999, 20], start=2)
    ]
    replay = Replay.hourly(
        make_dataframe(
            spark,
            RECEIVED_EVENTS,
            [sending(0, -500), sending(1, 40), *next_hour_events],
        )
    )
    _, late_counts = backfill_closed_windows(replay, runner)
    assert late_counts.events == 3


def test_deduplicates_retries_across_batches_and_replays_then_evicts_state(
    spark, runner, tmp_path
):
    for batch_index, batch in enumerate(
        [
            [sending(1)] * 50,
            [sending(1), sending(1, 1)],
            [sending(1, 1), sending(2, 500)],
        ]
    ):
        events = TILL_EVENTS.stream(
            spark, append_rows(tmp_path, TILL_EVENTS, batch)
        ).select(*EVENT_COLUMNS)
        live_table = deduplicate_retries(events, runner)
        event_times = collect_sorted_tuples(live_table.result(), "evento_ts")
        if batch_index == 1:
            delete_commits_from(2, Path(runner.warehouse.root.path))
    assert event_times == [
        (seconds_after_noon(0),),
        (seconds_after_noon(1),),
        (seconds_after_noon(500),),
    ]
    assert live_table.query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_retries_with_new_timestamps_are_deduplicated_by_id(spark, runner, tmp_path):
    for batch in ([sending(1)], [sending(1, 1), sending(2, 2)]):
        events = TILL_EVENTS.stream(spark, append_rows(tmp_path, TILL_EVENTS, batch))
        event_times = collect_sorted_tuples(
            runner.append("unicos", deduplicate_by_transaction_id(events)).result(),
            "evento_ts",
        )
    assert event_times == [(seconds_after_noon(0),), (seconds_after_noon(2),)]


def test_double_charges_are_detected_once_across_batches_and_old_charges_are_evicted(
    spark, warehouse, tmp_path
):
    batches = [
        [sending(1, 290), sending(2, 290)],
        [sending(2, 290), sending(3, 350), sending(4, 350.000001)],
        [sending(1, 290), sending(3, 350), sending(5, 410), sending(6, 9000)],
    ]
    for batch_index, batch in enumerate(batches):
        pairs = stream_double_charges(
            spark, append_rows(tmp_path, TILL_EVENTS, batch), warehouse.root.path
        )
        if batch_index == 1:
            delete_commits_from(1, Path(warehouse.root.path))
    assert collect_sorted_tuples(pairs, "id_primera", "id_segunda") == [
        (1, 2),
        (1, 3),
        (2, 3),
        (3, 4),
        (3, 5),
        (4, 5),
    ]
    assert collect_sorted_tuples(
        warehouse.table("live/cobros_recientes_0").read(), "id_transaccion"
    ) == [(6,)]


def test_retry_storm_with_one_id_is_paired_only_with_other_ids(spark, tmp_path):
    retries = [sending(n, n / 1000, id_transaccion=1) for n in range(200_000)]
    data_dir = append_rows(
        tmp_path, TILL_EVENTS, [*retries, sending(-1, 100, id_transaccion=2)]
    )
    assert stream_double_charges(spark, data_dir).count() == 120_001


@pytest.mark.parametrize(("ids", "expected"), [(300, 300 * 299 // 2), (2, 150 * 150)])
def test_retry_storm_with_different_ids_is_paired_without_partition_skew(
    spark, ids, expected
):
    retries = [sending(n, n / 100, id_transaccion=n % ids) for n in range(300)]
    charges = make_dataframe(spark, RECEIVED_EVENTS, retries).withColumn(
        "nuevo", lit(True)
    )
    pairs = find_double_charges(charges, timedelta(minutes=1), tile=32)
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            pairs.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == pairs.distinct().count() == expected
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_charge_too_late_to_match_is_quarantined(spark, warehouse, tmp_path):
    for batch in ([sending(1, 500)], [sending(2, 479), sending(3, 480)]):
        pairs = stream_double_charges(
            spark, append_rows(tmp_path, TILL_EVENTS, batch), warehouse.root.path
        )
    assert collect_sorted_tuples(pairs, "id_primera", "id_segunda") == [(3, 1)]
    assert collect_sorted_tuples(
        warehouse.table("quarantine/cobros_tardios").read(), "id_transaccion"
    ) == [(2,)]


def test_renaming_store_preserves_aggregation_state(spark, tmp_path):
    for event_id, store_name in enumerate(["Centro", "Plaza"]):
        events = TILL_EVENTS.stream(
            spark, append_rows(tmp_path, TILL_EVENTS, [sending(event_id)])
        )
        minute_kpis = store_kpis_per_minute(
            events,
            make_dataframe(spark, STORE_LIST.schema, [("N1", "Norte", store_name)]),
        )
        runner = StreamRunner.once(spark, str(tmp_path / "out"))
        result = runner.upsert(
            "minutos", minute_kpis, ["minuto", "sucursal"], partition_by_day("minuto")
        ).result()
    assert collect_sorted_tuples(result, "nombre", "transacciones") == [("Plaza", 2)]


def test_relay_publishes_only_new_events(spark, runner, tmp_path):
    topic = sales_topic(runner.warehouse)
    for batch in ([sending(1)], [sending(2)]):
        runner.supervise(
            [
                relay(
                    TILL_EVENTS.stream(
                        spark, append_rows(tmp_path, TILL_EVENTS, batch)
                    ),
                    topic,
                    runner,
                )
            ]
        )
    assert collect_sorted_tuples(topic.read(spark), "posicion") == [(1,), (2,)]


def test_landing_files_are_loaded_once_across_restarts(runner, tmp_path):
    for run_number, name in enumerate(["mayo", "junio", None], start=1):
        if name:
            write_sales_csv(
                tmp_path / "in" / f"{name}.csv",
                [raw_sale(1)] * run_number + [raw_sale(None)],
            )
        bronze = ingest_landing_folder(
            str(tmp_path / "in"), runner, run_number
        ).result()
    summary = [
        (Path(path).stem, *metrics)
        for path, *metrics in collect_sorted_tuples(ingest_summary(bronze))
    ]
    assert summary == [("junio", 2, 3, 1), ("mayo", 1, 2, 1)]


def test_failure_in_one_sink_stops_consumer(spark, tables, warehouse):
    consumer = KpiConsumer(StreamRunner(warehouse, timedelta(seconds=10)))
    table_dir = Path(
        consumer.table(KPI_COUNTRY)
        .create_if_missing("ventana_inicio timestamp")
        .location()
    )
    # Force a write failure by creating a file where the writer needs a directory.
    (table_dir / "_temporary").write_text("rubbish")
    with pytest.raises(StreamingQueryException):
        consumer.run(TOPIC_MESSAGES.stream(spark, tables["awkward"]))
    assert not spark.streams.active


def test_query_failure_stops_all_supervised_queries(spark, tables, warehouse):
    runner = StreamRunner(warehouse, timedelta(seconds=10))
    events = TILL_EVENTS.stream(spark, tables["awkward"])
    failing_stream = events.where(assert_true(col("id_envio") < 0).isNull())
    with pytest.raises(StreamingQueryException):
        runner.supervise(
            [
                runner.append("sana", events).query,
                runner.append("rota", failing_stream).query,
            ]
        )
    assert not spark.streams.active


def test_sigint_stops_monitor_after_current_trigger(spark, tables, warehouse, capsys):
    def interrupt_and_show() -> None:
        os.kill(os.getpid(), signal.SIGINT)
        consumer.show()

    consumer = KpiConsumer(StreamRunner(warehouse, timedelta(seconds=10)))
    original_handler = signal.getsignal(signal.SIGINT)
    query = consumer.start(
        TOPIC_MESSAGES.stream(spark, tables["awkward"]), interrupt_and_show
    )
    consumer.runner.supervise([query])
    assert not query.isActive and query.exception() is None
    assert (warehouse.root / "checkpoints/consumidor/commits/0").exists()
    assert signal.getsignal(signal.SIGINT) is original_handler
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in ("KPI_Global", "KPI_Pais", "KPI_Categoria"))
    assert sum("|2025-" in line for line in stdout.splitlines()) == 25


def test_local_session_defaults_to_one_state_store_per_core(spark, tables, runner):
    shuffle_partitions_conf = "spark.sql.shuffle.partitions"
    with settings(spark, {shuffle_partitions_conf: "200"}):
        spark.conf.unset(shuffle_partitions_conf)
        live_table = KPI_GLOBAL.maintain(
            TOPIC_MESSAGES.stream(spark, tables["awkward"]), runner
        )
        live_table.result()
        assert spark.conf.get(shuffle_partitions_conf, None) is None
    (state_operator,) = live_table.query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism
