"""Every job against its DuckDB statement, on the smallest sample and on the copy with odd rows."""

import os

import pytest

from linkfunnel import jobs
from linkfunnel.plans import oracle
from oracle_compare import assert_same

NAMES = oracle.available()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, data_dir), oracle.statement(name), data_dir)
