"""Every query with reference SQL, over small tables full of NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os
from importlib import resources

import pytest

from tessera.plans import clustering, documents, graph, hierarchy, reports, spatial, streams, text
from tests.conftest import data_root
from tests.oracle import assert_same_rows, reference_sql

MODULES = (clustering, documents, graph, hierarchy, reports, spatial, streams, text)
NAMES = sorted(p.name[:-4] for p in resources.files("tessera.plans").joinpath("sql").iterdir()
               if p.name.endswith(".sql"))


def _query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_match_sql(spark, odd_dir, name):
    assert_same_rows(_query(name)(spark, odd_dir), odd_dir, reference_sql(name))
