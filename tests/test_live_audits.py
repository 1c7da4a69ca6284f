"""Tests that the streaming audits match the actual behaviour of the parser and the streaming query."""

import os

from tests.support import (
    append_rows,
    seconds_after_noon,
    make_dataframe,
    sending,
    settings,
    collect_sorted_tuples,
)
from tillhouse.schemas import MESSAGES
from tillhouse.sources.datasets import TILL_EVENTS
from tillhouse.streaming.audits.payloads import audit_fields
from tillhouse.streaming.audits.transport import evaluate_lateness_limits
from tillhouse.streaming.lateness import record_closed_windows


def test_field_audit_reports_out_of_range_numbers_and_duplicate_keys(spark):
    # Synthetic payloads that are valid JSON but contain values the parser cannot accept as is.
    payloads = [
        '{"unidades": 2147483647, "id_cliente": 2147483648, "total_gtq": null}',
        '{"unidades": 2147483648, "total_gtq": 1e999}',
        '{"pais": "a", "pais": 1, "sucursal": "b"}',
        '{"pais": "a", "pais": "b", "x": {"k": 1, "k": 2}}',
    ]
    messages_df = make_dataframe(
        spark,
        MESSAGES,
        [
            (0, n, seconds_after_noon(0), payload.encode())
            for n, payload in enumerate(payloads)
        ],
    )
    assert collect_sorted_tuples(
        audit_fields(messages_df), "clave", "tipo", "estado", "veces"
    ) == [
        ("id_cliente", "integer", "expected", 1),
        ("pais", "integer", "repeated_key", 1),
        ("pais", "string", "repeated_key", 1),
        ("pais", "unknown", "unreadable", 2),
        ("sucursal", "string", "expected", 1),
        ("total_gtq", "decimal", "out_of_range", 1),
        ("total_gtq", "null", "expected", 1),
        ("unidades", "integer", "expected", 1),
        ("unidades", "integer", "out_of_range", 1),
        ("x", "unknown", "unreadable", 1),
    ]


def test_lateness_audit_matches_events_dropped_across_micro_batches(
    spark, runner, tmp_path
):
    # Event times per micro-batch. Of the late events, 100 is accepted, 200 is dropped and 965 counts in one window.
    batches = [[1000], [100], [200, 965], [9000], [9000]]
    events_dir = tmp_path / f"{TILL_EVENTS.name}.parquet"
    for batch_id, event_times in enumerate(batches):
        append_rows(
            tmp_path,
            TILL_EVENTS,
            [
                sending(time, time, recibido_ts=seconds_after_noon(10 * batch_id))
                for time in event_times
            ],
        )
        os.utime(events_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
    with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        events_df = (
            spark.readStream.schema(TILL_EVENTS.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(events_dir))
        )
        counts_by_window = dict(
            collect_sorted_tuples(
                record_closed_windows("w", events_df, runner).result(),
                "ventana_inicio",
                "transacciones",
            )
        )

    windows_per_event = [
        sum(
            seconds_after_noon(time // 10 * 10 - offset) in counts_by_window
            for offset in (0, 10, 20)
        )
        for time in (100, 200, 965)
    ]
    assert windows_per_event == [3, 0, 1]
    audit_df = evaluate_lateness_limits(TILL_EVENTS.read(spark, str(tmp_path)), [20])
    assert collect_sorted_tuples(audit_df, "afectados", "perdidos") == [(2, 1)]
