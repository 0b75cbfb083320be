"""The shared session and data folders. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import inspect
import os
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_data
from tests.support import LOCAL_SPARK_CONFIG, append_parquet_file
from ticketloom.cli import build_parser
from ticketloom.session import build_session
from ticketloom.sources.tables import SCHEMAS

_FUTURE_KEY = pytest.StashKey[Future]()
_MAX_CONCURRENT_CASES = 5


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    os.environ["TZ"] = "UTC"
    time.tzset()
    with build_session("tests", conf=LOCAL_SPARK_CONFIG) as session:
        session.sparkContext.setLogLevel("ERROR")
        # Start the `foreachBatch` callback server up front because PySpark's lazy initialization is not thread-safe.
        ensure_callback_server_started(session.sparkContext._gateway)
        yield session


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_parquet_file(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def command(spark: SparkSession) -> Callable[..., None]:
    """Return a function that runs a CLI command in the test Spark session."""

    def run(*argv: object) -> None:
        args = build_parser().parse_args([str(arg) for arg in argv])
        args.run(spark, args)

    return run


@pytest.fixture
def environment(monkeypatch: pytest.MonkeyPatch, tmp_path: Path) -> None:
    """Set the deployment environment variables, using dummy Kafka broker addresses."""
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "one:9092,two:9092")
    monkeypatch.setenv("KAFKA_TOPIC", "support")
    monkeypatch.setenv("OUTPUT_PATH", str(tmp_path / "out"))


@pytest.fixture(autouse=True)
def _run_cases_side_by_side(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> None:
    """Run all selected cases of a test marked `side_by_side` in a thread pool during setup of its first case.

    Queries on small datasets spend most of their time in single-threaded planning. Each case gets its own Spark
    session and `tmp_path`; all other fixtures are shared.
    """
    if (
        not request.node.get_closest_marker("side_by_side")
        or _FUTURE_KEY in request.node.stash
    ):
        return

    def resolve_argument(name: str, params: dict[str, object]) -> object:
        if name == "spark":
            return request.getfixturevalue(name).newSession()
        if name == "tmp_path":
            return tmp_path_factory.mktemp("case")
        if name == "any_data":
            return request.getfixturevalue(params[name])
        return params[name] if name in params else request.getfixturevalue(name)

    test_fn = request.function
    with ThreadPoolExecutor(_MAX_CONCURRENT_CASES) as pool:
        for case in (
            item for item in request.session.items if item.function is test_fn
        ):
            kwargs = {
                name: resolve_argument(name, case.callspec.params)
                for name in inspect.signature(test_fn).parameters
            }
            case.stash[_FUTURE_KEY] = pool.submit(test_fn, **kwargs)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the stored result of a case that already ran in the thread pool instead of rerunning it."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
