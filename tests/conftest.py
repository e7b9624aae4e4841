import pytest

from episcope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="episcope-tests",
                            conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    from support import data_root as root
    return root()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for the tables a test writes."""
    return str(tmp_path)
