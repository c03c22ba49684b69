import os
import tempfile

import pytest

from trialkit.session import local_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="trialkit-test-ckpt-")
    s = local_session(cores="*", shuffle_partitions=8, checkpoint_dir=ckpt, app_name="trialkit-tests")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
