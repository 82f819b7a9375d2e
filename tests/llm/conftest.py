import os
import tempfile

import pytest

# Python workers import the package too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH", "")]))


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """A folder for small tables that a test writes."""
    return tempfile.mkdtemp(dir=tmp_path_factory.getbasetemp())
