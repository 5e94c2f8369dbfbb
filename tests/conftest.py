import os
from pathlib import Path

import pytest

from almoner import build_session, open_database
from tests.messy import generate_messy_tables
from tests.support import LARGE_SCALE_CONF, settings, write_export

# Tests run thousands of tiny queries, whose generated code is never worth optimising.
JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    """Create a session that exposes edge cases: midnight DST transitions, Turkish locale, no implicit cross joins."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Duser.language=tr -Duser.country=TR {JIT_OPTIONS}",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request, spark):
    """Run a test once with the query plans for small tables and once with those for large, skewed tables."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "as_if_large" else {}):
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample exports sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, list[dict]]:
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy(tmp_path_factory, messy_rows) -> str:
    return write_export(tmp_path_factory.mktemp("messy"), files=3, **messy_rows)


@pytest.fixture(scope="session")
def blank(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("blank"))


@pytest.fixture
def export(tmp_path_factory):
    """Return a factory that writes the given tables to a new export directory and returns its path."""
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), **tables)


@pytest.fixture
def database(spark, export):
    return lambda **tables: open_database(spark, export(**tables))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture(params=["messy", "small_sample", "blank"])
def any_export(request) -> str:
    return request.getfixturevalue(request.param)
