"""End-to-end tests for the CLI commands on small inputs."""

import subprocess
import sys
from pathlib import Path

import tillhouse
from tests.support import (
    append_rows,
    seconds_after_noon,
    raw_sale,
    sending,
    collect_sorted_tuples,
    write_sales_csv,
)
from tillhouse.cli import main
from tillhouse.registry import all_jobs
from tillhouse.sources.datasets import TILL_EVENTS
from tillhouse.streaming.consumer import KpiConsumer
from tillhouse.streaming.kpis import KPI_COUNTRY


def test_jobs_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(all_jobs())


def test_run_writes_result_table(tables, warehouse):
    assert (
        main(
            [
                "run",
                "raw_column_profile",
                "--data",
                tables["sf0.001"],
                "--warehouse",
                warehouse.root.path,
            ]
        )
        == 0
    )
    assert warehouse.table("results/raw_column_profile").read().count() == 11


def test_lakehouse_fails_without_input_and_succeeds_with_it(warehouse, tmp_path):
    command = [
        "lakehouse",
        "--input",
        str(tmp_path / "in"),
        "--warehouse",
        warehouse.root.path,
        "--stages",
        "bronze",
        "silver",
    ]
    assert main(command) == 1
    write_sales_csv(tmp_path / "in" / "mayo.csv", [raw_sale(1)])
    assert main(command) == 0
    assert collect_sorted_tuples(
        warehouse.table("silver/ventas_limpias").read(), "total_gtq"
    ) == [(20.0,)]


def test_publish_then_consume_and_watch(runner, tmp_path):
    events_path = TILL_EVENTS.path(
        append_rows(tmp_path, TILL_EVENTS, [sending(n, n) for n in range(5)])
    )
    topic_args = ["--topic", str(tmp_path / "topic")]
    stream_args = [*topic_args, "--once", "--window", "60", "--slide", "60"]
    assert main(["publish", "--events", events_path, "--limit", "3", *topic_args]) == 0
    assert (
        main(["consume", "--warehouse", runner.warehouse.root.path, *stream_args]) == 0
    )
    assert collect_sorted_tuples(KpiConsumer(runner).table(KPI_COUNTRY).read()) == [
        (seconds_after_noon(0), "Norte", 3, 60.0)
    ]
    # The console sink prints from the JVM, so run the command in a subprocess to capture its output.
    command = [sys.executable, "-m", "tillhouse", "watch", *stream_args]
    project_root = Path(tillhouse.__file__).parent.parent
    stdout = subprocess.run(
        command,
        cwd=project_root,
        capture_output=True,
        text=True,
        check=True,
        timeout=300,
    ).stdout
    output_rows = [
        [cell.strip() for cell in line.split("|")[1:-1]]
        for line in stdout.splitlines()
        if "|2025" in line
    ]
    assert sorted(output_rows) == [
        ["2025-04-01 12:00:00", "2025-04-01 12:01:00", "3", "60.0", "20.0", "6"],
        ["2025-04-01 12:00:00", "Despensa", "3", "60.0"],
        ["2025-04-01 12:00:00", "Norte", "3", "60.0"],
    ]


def test_relay_then_consume_normalises_values_and_drops_late_events(runner, tmp_path):
    common_args = [
        "--topic",
        str(tmp_path / "topic"),
        "--warehouse",
        runner.warehouse.root.path,
        "--once",
    ]
    consume_command = [
        "consume",
        "--tidy",
        "--lateness",
        "20",
        "--window",
        "60",
        "--slide",
        "60",
        *common_args,
    ]
    for batch in (
        [sending(1, pais=" NORTE"), sending(2), sending(3, 600)],
        [sending(4), sending(5, 601)],
    ):
        assert (
            main(
                [
                    "relay",
                    "--events",
                    TILL_EVENTS.path(append_rows(tmp_path, TILL_EVENTS, batch)),
                    *common_args,
                ]
            )
            == 0
        )
        assert main(consume_command) == 0
    assert collect_sorted_tuples(KpiConsumer(runner).table(KPI_COUNTRY).read()) == [
        (seconds_after_noon(0), "Norte", 2, 40.0),
        (seconds_after_noon(600), "Norte", 2, 40.0),
    ]
