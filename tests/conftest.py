import os

import pytest


@pytest.fixture(scope="session")
def spark():
    from countwatch.session import local_session

    s = local_session(cores=4, shuffle_partitions=8, app="countwatch-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
