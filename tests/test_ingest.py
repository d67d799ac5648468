"""Loading raw export files: line numbers across splits, reruns, changed files and files of unknown kind."""

import os

import pytest
from linkfunnel.sources.textfiles import numbered_lines


@pytest.fixture
def small_splits(spark):
    held = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    for name, value in held.items():
        spark.conf.set(name, value)


def test_line_numbers_are_exact_across_splits(spark, tmp_path, small_splits):
    # Made-up lines: empty ones, carriage returns, one longer than a split, and a last one without a line feed.
    texts = {
        "plain.txt": "".join(f"line {i} {'x' * (i % 37)}\n" for i in range(900)),
        "a b[1].txt": "\n\r\n\nfirst\rsecond\n" + "long " * 1000 + "\n\n" + "é\n" * 700 + "end",
        "empty.txt": "",
    }
    paths = []
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
        paths.append(str(tmp_path / name))
    found = numbered_lines(spark, paths, str(tmp_path / "staging"))
    assert found.rdd.getNumPartitions() > 1
    got = sorted((r.line_no, r.raw_data) for r in found.collect() if r.file_name.startswith("plain"))
    assert got == list(enumerate(texts["plain.txt"].split("\n")[:-1]))
    got = sorted((r.line_no, r.raw_data) for r in found.collect() if not r.file_name.startswith("plain"))
    assert got == list(enumerate(texts["a b[1].txt"].split("\n")))


# Made-up export records.
def line(event_id, stamp="8/1/24 9:05", extra=()):
    return "\t".join([event_id, "u1", stamp, "Alder", "p1", "connect", "web", "", *extra])


def loaded(store):
    return sorted((r.table_name, r.file_name, r.line_no, r.event_id, r.event_time is not None) for r in store.records().collect())
