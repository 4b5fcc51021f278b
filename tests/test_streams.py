import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import streams
from quarry.streaming import jobs
from quarry.streaming.state import MergedTable
from tests.conftest import assert_same, data_root, normalize, sf_dir

CASES = [(streams.stream_degree_difference, streams.STREAM_DEGREE_DIFFERENCE_SQL),
         (streams.stream_bigram_ratio, streams.STREAM_BIGRAM_RATIO_SQL),
         (streams.upsert_similar_pages, streams.UPSERT_SIMILAR_PAGES_SQL),
         (streams.stream_validate_signups, streams.STREAM_VALIDATE_SIGNUPS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_catch_up_equals_batch(spark, job, sql, where, tmp_path):
    d = sf_dir("0.01") if where == "sf0.01" else f"{data_root()}/odd"
    assert_same(job(spark, d, work_dir=str(tmp_path / "work")), sql, d)


def split_into_files(table_path, folder, parts, reverse=False):
    """Write a table's rows as several Parquet files, in shuffled order, for an appended stream."""
    t = pq.read_table(table_path)
    n = t.num_rows
    order = list(range(n))[::-1] if reverse else list(range(n))
    t = t.take(order)
    os.makedirs(folder, exist_ok=True)
    step = (n + parts - 1) // parts
    files = []
    for i in range(parts):
        f = os.path.join(folder, f"part-{i:03d}.parquet")
        files.append((f, t.slice(i * step, step)))
    return files


@pytest.mark.parametrize("make,table,sql", [
    (jobs.DegreeDifferenceStream, "links", streams.STREAM_DEGREE_DIFFERENCE_SQL),
    (jobs.BigramRatioStream, "bigram_counts", streams.STREAM_BIGRAM_RATIO_SQL),
    (jobs.SimilarPagesStore, "similar_pages", streams.UPSERT_SIMILAR_PAGES_SQL),
    (jobs.SignupValidationStream, "signups", streams.STREAM_VALIDATE_SIGNUPS_SQL),
], ids=["degree", "bigram", "pages", "signups"])
def test_restart_counts_each_row_once(spark, tmp_path, make, table, sql):
    d = sf_dir("0.01")
    src = str(tmp_path / "in")
    files = split_into_files(f"{d}/{table}.parquet", src, 4, reverse=True)
    work = str(tmp_path / "work")
    for f, part in files[:2]:
        pq.write_table(part, f)
    make(spark, src, work).run(max_files=1)
    # A second run over the same files (a restart) must not count them again.
    make(spark, src, work).run(max_files=1)
    for f, part in files[2:]:
        pq.write_table(part, f)
    job = make(spark, src, work)
    job.run(max_files=1)
    assert_same(job.result(), sql, d)


def test_replayed_batch_changes_nothing(spark, tmp_path):
    d = sf_dir("0.01")
    job = jobs.SimilarPagesStore(spark, f"{d}/similar_pages.parquet", str(tmp_path))
    batch = spark.read.parquet(f"{d}/similar_pages.parquet")
    job.merge(batch, 0)
    first = normalize(job.result().collect())
    job.merge(batch, 0)
    job.merge(batch, 1)
    assert normalize(job.result().collect()) == first


def test_small_batches_leave_older_state_alone(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "k long, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    for batch in range(7):
        table.add(spark.range(batch + 1).selectExpr("id AS k", "1L AS n"), batch)
        assert dict(table.read().collect()) == {k: batch + 1 - k for k in range(batch + 1)}
    # The seventh batch follows the full state of four and that of two more; its folder has its rows only.
    assert spark.read.parquet(table.versions()[6]).agg(F.sum("n")).first()[0] == 7
    assert dict(table.read(below=3).collect()) == {0: 3, 1: 2, 2: 1}
