"""Test that an extremely large amount does not fail a job or get dropped from its output."""

import pytest

from tests.support import (
    append_rows,
    raw_sale,
    make_sale,
    sending,
    collect_sorted_tuples,
)
from tillhouse.registry import all_jobs
from tillhouse.sources.datasets import (
    ARCHIVE,
    CATALOGUE,
    RAW_EXPORT,
    STORE_LIST,
    TILL_EVENTS,
)

EXPECTED = {
    "gold_global_kpis": (
        ["ingresos_totales_gtq", "ticket_promedio_gtq"],
        [(2e40, 1e40)],
    ),
    "stream_total_check": (
        ["id_envio", "total_esperado_gtq", "diferencia_gtq"],
        [(2, 0.0, 1e17)],
    ),
    "stream_customer_sessions": (
        ["id_cliente", "ingresos_gtq"],
        [(7, 20.0), (8, 1e17), (9, 3.3e21)],
    ),
    "stream_spend_milestones": (["id_envio", "nivel"], [(2, 2 * 10**14), (3, 6.6e18)]),
    "stream_revenue_spike_alerts": (["ingresos_gtq", "base_gtq"], [(1e17, 2.0)]),
    "stream_price_alerts": (["id_envio", "alerta"], [(3, "too_high")]),
    "customer_rfm": (["id_cliente", "gasto_gtq", "m"], [(7, 20.0, 1), (8, 1.6e26, 3)]),
    "payment_mix_by_channel": (
        ["ingresos_gtq", "ticket_promedio_gtq"],
        [(1.6e26, 8e25)],
    ),
}


@pytest.fixture(scope="session")
def outsized(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("outsized")
    append_rows(
        data_dir, RAW_EXPORT, [raw_sale(1), raw_sale(2, precio_unitario_gtq="1e40")]
    )
    append_rows(
        data_dir,
        ARCHIVE,
        [make_sale(1), make_sale(2, id_cliente=8, precio_unitario_gtq=8e25)],
    )
    append_rows(data_dir, CATALOGUE, [("Arroz", "Despensa", 10.0)])
    append_rows(data_dir, STORE_LIST, [("N1", "Norte", "Centro")])
    incorrect_total_event = sending(2, 60, id_cliente=8, unidades=0, total_gtq=1e17)
    correct_total_event = sending(
        3, 7200, id_cliente=9, unidades=3, precio_unitario_gtq=1.1e21, total_gtq=3.3e21
    )
    return append_rows(
        data_dir, TILL_EVENTS, [sending(1), incorrect_total_event, correct_total_event]
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", EXPECTED)
def test_extreme_amount_is_included_in_output(spark, outsized, name):
    columns, rows = EXPECTED[name]
    expected = [
        tuple(pytest.approx(v, rel=1e-15) if isinstance(v, float) else v for v in row)
        for row in rows
    ]
    assert (
        collect_sorted_tuples(all_jobs()[name](spark, outsized), *columns) == expected
    )
