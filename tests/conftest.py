import os
import tempfile

import duckdb
import pytest

from campaignlens.session import build_session, shared_dir

TABLES = ("fetch_periods", "contact_pages", "campaign_pages", "stat_responses",
          "campaign_events", "problem_responses")


def data_dir(name: str) -> str:
    """A sample folder under TEST_DATA_DIR; tests needing an absent one are skipped."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"sample tables {name} are not under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="campaignlens-tests")
    session.sparkContext.setLogLevel("ERROR")
    try:
        shared_dir(session)
    except ValueError:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="/tmp/run-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="/tmp/run-")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
