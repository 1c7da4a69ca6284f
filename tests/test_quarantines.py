"""Test that rejected rows are written to quarantine tables."""

from tests.support import (
    append_rows,
    make_change,
    make_file_lines,
    make_sale,
    sending,
    collect_sorted_tuples,
)
from tillhouse.plans.corrections.stored_sales import sales_upsert_changes
from tillhouse.plans.quality.deliveries import csv_file_audit
from tillhouse.sources.datasets import ARCHIVE, CHANGES, CSV_DELIVERIES, TILL_EVENTS
from tillhouse.streaming.loading import stream_to_silver


def test_malformed_csv_lines_are_quarantined_with_file_and_line_number(
    spark, warehouse, tmp_path
):
    lines = make_file_lines({"mayo.csv": ["a,b", '1,"2,3"', "", "1", "1,2,"]})
    csv_file_audit(
        spark, append_rows(tmp_path, CSV_DELIVERIES, lines), warehouse.root.path
    )
    assert collect_sorted_tuples(warehouse.table("quarantine/lineas_csv").read()) == [
        ("mayo.csv", 4, "1", "short"),
        ("mayo.csv", 5, "1,2,", "long"),
    ]


def test_invalid_changes_are_quarantined(spark, warehouse, tmp_path):
    append_rows(tmp_path, ARCHIVE, [make_sale(1)])
    changes = [
        make_change(1, None),
        make_change(2, 1, unidades=None),
        make_change(3, 1, unidades=None, anulada=True),
    ]
    assert (
        sales_upsert_changes(
            spark, append_rows(tmp_path, CHANGES, changes), warehouse.root.path
        ).count()
        == 0
    )
    assert collect_sorted_tuples(
        warehouse.table("quarantine/cambios").read(), "id_cambio"
    ) == [(1,), (2,)]


def test_invalid_streaming_events_are_quarantined(spark, warehouse, tmp_path):
    events = [
        sending(1),
        sending(2, unidades=None),
        sending(3, precio_unitario_gtq=0.0),
        sending(4, evento_ts=None),
    ]
    assert (
        stream_to_silver(
            spark, append_rows(tmp_path, TILL_EVENTS, events), warehouse.root.path
        ).count()
        == 1
    )
    assert collect_sorted_tuples(
        warehouse.table("quarantine/eventos").read(), "id_envio"
    ) == [(2,), (3,), (4,)]
