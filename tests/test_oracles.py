"""Every job with a ``<NAME>_SQL`` constant beside it must return the same rows as DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import ledgerframe.plans
import ledgerframe.streaming
from tests.oracle import assert_matches, duck


def _modules():
    for package in (ledgerframe.plans, ledgerframe.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            yield importlib.import_module(f"{package.__name__}.{info.name}")


def _pairs():
    found = []
    for module in _modules():
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    found.append(pytest.param(job, getattr(module, attr), id=attr[:-4].lower()))
    return found


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_duckdb(spark, sf001, con, job, sql):
    assert_matches(job(spark, sf001), con, sql)


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_duckdb_on_odd_rows(spark, odd_dir, odd_con, job, sql):
    """The small copy with NULLs, repeated rows and repeated keys."""
    assert_matches(job(spark, odd_dir), odd_con, sql)
