"""Small edge-case tables with many ties, nulls, duplicates, hot keys and boundary values.

All data is synthetic, including the deliberately corrupted text and messages.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.support import (
    append_rows,
    seconds_after_noon,
    make_change,
    make_file_lines,
    raw_sale,
    make_sale,
    sending,
)
from tillhouse.schemas import EVENT_JSON, SALE_COLUMNS
from tillhouse.sources import datasets

PRODUCTS = [
    ("Arroz", "Despensa", 10.0),
    ("arroz", "Despensa", 10.1),
    ('Té "Sol", 20 u', "Café y Té", 0.1),
    ("Ñame", "Huerta", 3.3),
    ("Sal", "Despensa", 0.03),
    ("🥑", "Huerta", 7.5),
    ("Ｚumo", "Jugos", 12.25),
    ("Nunca vendido", "Jugos", 1.0),
]
STORES = [
    ("N1", "Norte", "Centro"),
    ("N2", "Norte", "Puerto"),
    ("S1", "Sur", "Centro"),
    ("X1", "Sur", "Cerrada"),
]

_DATES = [
    "2024-02-29",
    " 2025-04-01 ",
    "2025-04-01",
    "2025-03-31",
    "2025-04-02",
    "1999-12-31",
]
_BAD_DATES = [
    "2023-02-29",
    "2024-1-5",
    "2024",
    "0000-01-01",
    "2024-01-01\t",
    "2024-01-01 10:00",
    "",
    None,
]
_UNITS = ["1", "2", "02", " 2 ", "2.9", "+3", "4.", "2147483647"]
_BAD_UNITS = [
    "0",
    "0.99999999999999999",
    "-1",
    "1,5",
    "2147483648",
    "2d",
    "\t2",
    "NaN",
    "٣",
    "",
    None,
]
_PRICES = [
    "10",
    "10.0",
    "1.005",
    "12.345",
    "0.001",
    ".5",
    "2.675",
    " 7.1 ",
    "7401234567.89",
]
_BAD_PRICES = [
    "0",
    "0.00",
    "-3",
    "NaN",
    "Infinity",
    "12,5",
    "Q5",
    "5f",
    "0x1p3",
    "5 ",
    "1e999",
    "",
    None,
]
_NAME_VARIANTS = [
    "Norte",
    " norte ",
    "NORTE",
    "río  sur",
    "RÍO SUR",
    "río sur",
    "a-b c'd",
    "Norte\t",
    "",
    "  ",
    None,
]
_MALFORMED_MESSAGES = [
    None,
    "",
    "  ",
    "null",
    "{}",
    "[1, 2]",
    "hola",
    '[{"timestamp": "2025-04-01T12:00:00Z"}]',
    '{"timestamp": "2025-04-01T12:00:00Z", "total_gtq": 5',
    '{"timestamp": "2025-04-01T12:00:00Z", "pais": "Nor',
    '{"timestamp": "2025-04-01T12:00:00Z", "total_gtq": 5} y más',
    "{'timestamp': '2025-04-01T12:00:00Z'}",
    '{"Timestamp": "2025-04-01T12:00:00Z", "caja": {"timestamp": "2025-04-01T12:00:00Z"}}',
]
_EDGE_CASE_FIELDS = [
    *(
        {"timestamp": text}
        for text in ("2025-04-01T06:00:05-06:00", "2025-04-01T12:00:05", "2025-04-01")
    ),
    *(
        {"timestamp": text}
        for text in (
            "2025-04-01T12:00:09.9999999Z",
            "2025-02-30T10:00:00Z",
            "",
            17,
            None,
        )
    ),
    *({"unidades": value} for value in ("3", 2.5, 2**31, -4, True)),
    *({"total_gtq": value} for value in ("48.10", "NaN", 7, 0.005, 1.004, -0.015, [1])),
    *({"id_transaccion": value} for value in ("T-1", 2**40, 2**63, 1.5)),
    *({"pais": value} for value in (7, False, {"k": [1, 2]})),
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all edge-case datasets to ``folder`` and return its path."""
    random = Random(seed)
    generators = {
        datasets.RAW_EXPORT: _generate_raw_sales,
        datasets.CSV_DELIVERIES: _generate_deliveries,
        datasets.ARCHIVE: _generate_archive,
        datasets.CHANGES: _generate_changes,
        datasets.TILL_EVENTS: _generate_till_events,
        datasets.TOPIC_MESSAGES: _generate_messages,
        datasets.REVIEWED_EVENTS: _generate_reviews,
    }
    for dataset, generate_rows in generators.items():
        rows = generate_rows(random)
        random.shuffle(rows)
        append_rows(folder, dataset, rows[::2])
        append_rows(folder, dataset, rows[1::2])
    append_rows(folder, datasets.CATALOGUE, PRODUCTS)
    return append_rows(folder, datasets.STORE_LIST, STORES)


def _random_sale_fields(random: Random) -> dict:
    product, category, price = random.choice(
        [*PRODUCTS[:-1], ("Aroz", "Despensa", 10.0), (None, None, 5.0)]
    )
    price_factor = random.choice([1, 1, 1, 0.84, 0.85, 0.88, 1.12, 1.15, 1.16])
    return {
        "id_cliente": random.choice([1, 1, 1, 1, 2, 3, None, random.randrange(-3, 25)]),
        "pais": random.choice(["Norte", "Norte", "Norte", "Sur", None]),
        "sucursal": random.choice(
            ["Centro", "Centro", "Centro", "Puerto", "centro", None]
        ),
        "producto": product,
        "categoria": random.choice([category, category, category, " huerta", None]),
        "unidades": random.choice([1, 1, 2, 5]),
        "precio_unitario_gtq": round(price * price_factor, 2),
        "canal_venta": random.choice(["Tienda", "Web", "web", None]),
        "metodo_pago": random.choice(["Contado", "Vale", None]),
    }


def _generate_raw_sales(random: Random) -> list[dict]:
    rows = [
        raw_sale(
            random.choice(
                [
                    None,
                    700,
                    700,
                    -64,
                    63,
                    64,
                    2**22,
                    2**42 + 5,
                    *random.sample(range(600, 900), 12),
                ]
            ),
            **_random_sale_fields(random)
            | {
                "fecha_compra": random.choice(_DATES * 6 + _BAD_DATES),
                "unidades": random.choice(_UNITS[:-1] * 8 + _BAD_UNITS),
                "precio_unitario_gtq": random.choice(_PRICES * 6 + _BAD_PRICES),
                "pais": random.choice(_NAME_VARIANTS),
                "categoria": random.choice(
                    [*_NAME_VARIANTS, "dos\nlíneas", 'con, "comillas"']
                ),
                "canal_venta": random.choice(_NAME_VARIANTS),
            },
        )
        for _ in range(500)
    ]
    return [
        *rows,
        *rows[:40],
        raw_sale(5000, unidades=_UNITS[-1]),
        raw_sale(5001),
        raw_sale(5001, unidades="02"),
    ]


def _generate_deliveries(random: Random) -> list[dict]:
    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"{}"'.format(text.replace('"', '""'))
            if set(text) & set('",') or random.random() < 0.1
            else text
        )

    def generate_csv_lines(*header: str) -> list[str]:
        rows = [
            row | {"cupon": "C1", "Cupon": "C2", "no. de, caja": 7}
            for row in _generate_raw_sales(random)[:40]
        ]
        lines = [
            ",".join(format_csv_field(row.get(name)) for name in header) for row in rows
        ]
        return [
            ",".join(map(format_csv_field, header)),
            *lines,
            "",
            " ",
            "#1,\\",
            lines[0] + ",",
            lines[1],
            ",".join(header[:2]),
        ]

    files = {
        "a.csv": generate_csv_lines(*SALE_COLUMNS),
        "B.csv": generate_csv_lines(*SALE_COLUMNS[:-1]),
        "b é/1.csv": generate_csv_lines("cupon", *reversed(SALE_COLUMNS)),
        "c.csv": generate_csv_lines(
            *SALE_COLUMNS, "no. de, caja", "Cupon", "cupon", "archivo"
        ),
        "solo_cabecera.csv": ["id_transaccion,nunca"],
        "tipos.csv": [
            "i,l,h,d,f,v",
            "+1,2147483648,9223372036854775808,1.5,2024-02-29,",
            "-2147483648,1,1,2,,",
        ],
        "z.csv": generate_csv_lines(*SALE_COLUMNS),
    }
    return [line | {"linea": line["linea"] * 3 - 5} for line in make_file_lines(files)]


def _day(random: Random) -> date:
    return date(2022, 11, 20) + timedelta(
        days=random.choice(
            [3, 3, 420, 420, random.randrange(75), random.randrange(420)]
        )
    )


def _generate_archive(random: Random) -> list[dict]:
    daily_sales = [
        make_sale(
            2000 + day,
            fecha_compra=date(2022, 11, 20) + timedelta(days=day),
            pais="Este",
        )
        for day in range(80)
    ]
    return daily_sales + [
        make_sale(sale_id, fecha_compra=_day(random), **_random_sale_fields(random))
        for sale_id in range(-5, 650)
    ]


def _generate_changes(random: Random) -> list[dict]:
    invalid_overrides = [
        {"fecha_compra": None},
        {"unidades": 0},
        {"unidades": None},
        {"precio_unitario_gtq": -1.0},
        *[{}] * 12,
    ]
    rows = [
        make_change(
            change_id,
            random.choice([None, 9, 9, 2**33, *random.sample(range(630, 670), 3)]),
            random.randrange(4),
        )
        | _random_sale_fields(random)
        | {
            "fecha_compra": _day(random),
            "anulada": random.random() < 0.25,
            "motivo": random.choice(["error", None]),
        }
        | random.choice(invalid_overrides)
        for change_id in range(150)
    ]
    return [
        *rows,
        *rows[:15],
        make_change(200, 1, fecha_compra=date(2030, 1, 1), categoria=None),
    ]


def _generate_till_events(random: Random) -> list[dict]:
    rows = []
    for _ in range(400):
        offset_seconds = random.choice(
            [-43210, -60, 0, 300, 900, 3590]
        ) + random.choice([0, 0, 10, 20, 60, 29.999999, 60.000001])
        sale_fields = _random_sale_fields(random)
        row = (
            sending(0, offset_seconds)
            | sale_fields
            | {
                "recibido_ts": seconds_after_noon(
                    offset_seconds + random.choice([0, 0, 0, -2, 20, 21, 3600])
                ),
                "id_transaccion": random.randrange(640, 940),
                "pais": random.choice(_NAME_VARIANTS),
                "sucursal": random.choice(
                    ["N1", "N1", "N1", " N1", "n1", "N2", "S1", None]
                ),
                "total_gtq": random.choice(
                    [
                        round(
                            sale_fields["unidades"]
                            * sale_fields["precio_unitario_gtq"],
                            2,
                        ),
                        250.0,
                        -200.01,
                        0.0,
                    ]
                ),
            }
        )
        null_column = random.choice(
            [
                "id_transaccion",
                "evento_ts",
                "total_gtq",
                "unidades",
                "precio_unitario_gtq",
                *[None] * 15,
            ]
        )
        rows.append(row | {null_column: None} if null_column else row)
    return [row | {"id_envio": index} for index, row in enumerate(rows + rows[:30])]


def _generate_reviews(random: Random) -> list[dict]:
    return [
        row
        | {
            "fecha_revision": date(2025, 4, random.randint(1, 28)),
            "fraude": random.choice([True, False, None]),
        }
        for row in _generate_till_events(random)
    ]


def _generate_messages(random: Random) -> list[dict]:
    events = [
        row | {"timestamp": row["evento_ts"] and row["evento_ts"].isoformat()}
        for row in _generate_till_events(random)[:150]
    ]
    events += [random.choice(events) | overrides for overrides in _EDGE_CASE_FIELDS]
    payloads = [
        json.dumps(
            {key: event[key] for key in random.sample(EVENT_JSON.names, 12)},
            ensure_ascii=random.random() < 0.5,
        )
        for event in events
    ] + _MALFORMED_MESSAGES
    offsets = random.sample(range(65_400, 65_700), len(payloads))
    return [
        {
            "particion": random.choice([0, 0, 0, 1]),
            "posicion": offset,
            "kafka_ts": seconds_after_noon(offset + random.randrange(9)),
            "valor": payload if payload is None else payload.encode(),
        }
        for offset, payload in zip(offsets, payloads, strict=True)
    ] + [
        {
            "particion": 9,
            "posicion": 0,
            "kafka_ts": seconds_after_noon(65_699),
            "valor": b"{}",
        }
    ]
