import functools
import sys

import pytest
from tests.support.awkward import edge_case_tables, degenerate_tables
from tests.support.dataset import Dataset


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return Dataset.write(tmp_path_factory.mktemp("awkward"), edge_case_tables())


@pytest.fixture
def data(dataset_name, request, tmp_path_factory):
    if dataset_name == "awkward":
        return request.getfixturevalue("awkward")
    if dataset_name in ("barren", "empty"):
        return Dataset.write(
            tmp_path_factory.mktemp(dataset_name),
            degenerate_tables() if dataset_name == "barren" else {},
        )
    return Dataset(request.getfixturevalue("data_root") / dataset_name)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Re-resolve a test's ``job`` parameter from its module so that it also uses the version wrapped with checks."""
    if job := pyfuncitem.funcargs.get("job"):
        pyfuncitem.funcargs["job"] = getattr(sys.modules[job.__module__], job.__name__)
