import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from covermart import Book
from covermart.session import build_session
from tests.odd_book import make_edge_case_tables
from tests.support import write_book


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny jobs, which don't benefit from a large heap or full JIT.
            "spark.driver.extraJavaOptions": (
                "-Xmn400m -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving time to check that no result depends on it.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_book(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_book(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_book(spark, tmp_path) -> Callable[..., Book]:
    book_ids = count()
    return lambda **tables: Book.from_folder(
        spark, write_book(tmp_path / f"book{next(book_ids)}", **tables)
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Simulate a cluster by disabling automatic broadcast joins and adding shuffle partitions."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
