"""Fixtures shared by all tests."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.support import DATASETS, append_rows, build_local_session
from tillhouse.sources.tables import Warehouse
from tillhouse.streaming.runner import StreamRunner

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run the cases of a ``concurrent`` test in a thread pool, since one small job cannot saturate the cores."""
    if pyfuncitem.get_closest_marker("concurrent") is None:
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        pool = ThreadPoolExecutor(5)
        pyfuncitem.config.add_cleanup(lambda: pool.shutdown(cancel_futures=True))
        for case in (
            item for item in pyfuncitem.session.items if item.function is test_func
        ):
            args_by_name = pyfuncitem.funcargs | case.callspec.params
            case.stash[_FUTURE_KEY] = pool.submit(
                test_func,
                *map(args_by_name.get, inspect.signature(test_func).parameters)
            )
    pyfuncitem.stash[_FUTURE_KEY].result(timeout=600)
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def tables(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return data directories by name: one per scale factor, one of edge cases and one of empty tables."""
    sf_dirs = {
        scale_factor: str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
        for scale_factor in ("sf0.001", "sf0.01", "sf0.1")
    }
    empty_dir = tmp_path_factory.mktemp("empty")
    for dataset in DATASETS:
        append_rows(empty_dir, dataset, [])
    return sf_dirs | {
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": str(empty_dir),
    }


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def runner(warehouse: Warehouse) -> StreamRunner:
    return StreamRunner(warehouse)
