"""The merged fact table equals the full one after files are added and replaced."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from linkfunnel import jobs
from linkfunnel.sources.events import TABLE_FILES
from linkfunnel.streaming.mergelog import doubling_ranges


def _rows(df):
    return sorted(map(str, df.collect()))


def test_reruns_merge_added_and_replaced_files(spark, data_root):
    folder = tempfile.mkdtemp(prefix="linkfunnel-merge-")
    first, odd = os.path.join(data_root, "sf0.001"), os.path.join(data_root, "odd")
    for name in TABLE_FILES.values():
        os.mkdir(os.path.join(folder, f"{name}.parquet"))
        shutil.copy(os.path.join(first, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet", "a.parquet"))
    assert _rows(jobs.incremental_fact_merge(spark, folder)) == _rows(jobs.connection_facts(spark, folder))
    for name in TABLE_FILES.values():
        part = spark.read.parquet(os.path.join(odd, f"{name}.parquet")).limit(500).toPandas()
        part.to_parquet(os.path.join(folder, f"{name}.parquet", "b.parquet"))
    merged = _rows(jobs.incremental_fact_merge(spark, folder, rows_per_batch=300))
    assert merged == _rows(jobs.connection_facts(spark, folder))
    part.head(200).to_parquet(os.path.join(folder, f"{name}.parquet", "b.parquet"))
    assert _rows(jobs.incremental_fact_merge(spark, folder)) == _rows(jobs.connection_facts(spark, folder))


def test_batches_of_a_long_file_double():
    ranges = list(doubling_ranges(1000, 100))
    assert ranges == [(0, 100), (100, 300), (300, 700), (700, 1500)]
    assert len(list(doubling_ranges(200_000_000, 1_000_000))) == 8


def test_files_of_a_batch_are_read_in_one_scan(spark, data_root, monkeypatch):
    folder = tempfile.mkdtemp(prefix="linkfunnel-merge-")
    for name in TABLE_FILES.values():
        rows = pq.read_table(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        os.mkdir(os.path.join(folder, f"{name}.parquet"))
        for k, (first, end) in enumerate([(0, 50), (50, 200), (200, len(rows))]):
            pq.write_table(rows.slice(first, end - first), os.path.join(folder, f"{name}.parquet", f"{k}.parquet"))
    scans = []
    read = jobs.read_with_position
    monkeypatch.setattr(jobs, "read_with_position", lambda spark, *paths: scans.append(len(paths)) or read(spark, *paths))
    merged = _rows(jobs.incremental_fact_merge(spark, folder, rows_per_batch=2500))
    assert merged == _rows(jobs.connection_facts(spark, folder))
    # Some files end before the second batch.
    assert scans[:3] == [3, 3, 3]
    assert sum(scans[3:]) == 1
