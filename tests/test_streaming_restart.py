"""Incremental jobs: the input arrives as several ordered files, the job is
stopped part-way and restarted with the same work folder, and the final
table equals the batch result over the whole input."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, duckdb_result
from ratescope.plans import reference_sql as sql
from ratescope.streaming import jobs as J
from ratescope.streaming.versioned import BucketedTable, VersionedTable

PARTS = 5


def _split_input(src_dir: str, dst_dir: str, tables: str, first: int) -> callable:
    """Copy the other tables and write ``tables`` (separated by spaces) as PARTS
    ordered part files, of which only the first ``first`` are visible at once;
    returns a function that writes the rest."""
    for name in ("reviews", "businesses", "hospital_reports", "lexicon", "target_users", "target_zips"):
        if name not in tables.split():
            shutil.copy(f"{src_dir}/{name}.parquet", f"{dst_dir}/{name}.parquet")
    rest = [_split_table(src_dir, dst_dir, table, first) for table in tables.split()]
    return lambda: [write() for write in rest]


def _split_table(src_dir: str, dst_dir: str, table: str, first: int) -> callable:
    rows = pq.read_table(f"{src_dir}/{table}.parquet")
    folder = f"{dst_dir}/{table}.parquet"
    os.makedirs(folder)
    size = -(-rows.num_rows // PARTS)

    def write(lo: int, hi: int) -> None:
        for i in range(lo, hi):
            path = f"{folder}/part-{i:05d}.parquet"
            pq.write_table(rows.slice(i * size, size), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    write(0, first)
    return lambda: write(first, PARTS)


CASES = [
    ("reviews", J.stream_reviews_to_table, sql.INGEST_REVIEWS),
    ("reviews", J.upsert_latest_ratings, sql.LATEST_RATING_WITH_DATE),
    ("reviews", J.stream_item_rater_counts, sql.ITEM_RATER_COUNTS),
    ("reviews", J.stream_term_usage_by_zip, sql.TERM_USAGE_BY_ZIP),
    ("reviews", J.stream_user_recommendations, sql.RECOMMEND_USER_BASED),
    ("hospital_reports", J.stream_bed_usage_by_zip, sql.BED_USAGE_BY_ZIP),
    ("hospital_reports", J.stream_full_hospital_alerts, sql.FULL_HOSPITAL_ALERTS),
    ("hospital_reports", J.merge_hospital_reports, sql.INGEST_HOSPITAL_REPORTS),
    ("reviews hospital_reports", J.stream_usage_with_outcome, sql.USAGE_WITH_OUTCOME),
]


@pytest.mark.parametrize("table,job,statement", CASES, ids=[c[1].__name__ for c in CASES])
def test_stop_and_restart_gives_batch_result(spark, data_root, scratch_dir, table, job, statement):
    src = f"{data_root}/sf0.01"
    data_dir = f"{scratch_dir}/input"
    os.makedirs(data_dir)
    rest = _split_input(src, data_dir, table, first=2)
    work = f"{scratch_dir}/work"
    job(spark, data_dir, work, max_files_per_trigger=1)
    rest()
    result = job(spark, data_dir, work, max_files_per_trigger=1).toPandas()
    assert_same_rows(result, duckdb_result(src, statement))


def test_rejected_reports_are_kept_once(spark, data_root, scratch_dir):
    """A made-up report with bed numbers that can't be read arrives in the second file."""
    rows = pq.read_table(f"{data_root}/sf0.001/hospital_reports.parquet").slice(0, 40).to_pylist()
    rows[30] |= {"hospital_pk": "unreadable", "total_beds_7_day_avg": "many", "inpatient_beds_used_7_day_avg": "few"}
    folder = f"{scratch_dir}/input/hospital_reports.parquet"
    os.makedirs(folder)
    for i in range(2):
        pq.write_table(pa.Table.from_pylist(rows[20 * i : 20 * i + 20]), f"{folder}/part-{i}.parquet")
        J.merge_hospital_reports(spark, f"{scratch_dir}/input", f"{scratch_dir}/work", max_files_per_trigger=1)
    merged = J.merge_hospital_reports(spark, f"{scratch_dir}/input", f"{scratch_dir}/work")
    rejected = VersionedTable(spark, f"{scratch_dir}/work/rejected_reports").read_log()
    assert [r.reason for r in rejected.where("hospital_pk = 'unreadable'").collect()] == ["unparsable_number"]
    assert merged.where("hospital_pk = 'unreadable'").count() == 0


def test_a_batch_leaves_other_buckets_alone(spark, scratch_dir):
    rows = lambda pairs: spark.createDataFrame(pairs, "id long, value string")
    table = BucketedTable(spark, f"{scratch_dir}/table", ["id"], buckets=8)
    table.merge(rows([(i, "old") for i in range(100)]), lambda current: rows([(i, "old") for i in range(100)]), 0)
    before = table.folders()
    replace = lambda current: current.where("id != 5").unionByName(rows([(5, "new")]))
    touched = table.merge(rows([(5, "new")]), replace, 3)
    assert len(before) == 8 and len(touched) == 1
    assert {b for b, path in table.folders().items() if path != before[b]} == set(touched)
    assert {r.id: r.value for r in table.read().collect()} == {i: "new" if i == 5 else "old" for i in range(100)}
    assert {r.value for r in table.read(before=3).collect()} == {"old"}
    again = BucketedTable(spark, f"{scratch_dir}/table", ["id"], buckets=99)
    again.merge(rows([(5, "newer")]), lambda current: rows([]), 3)  # a version that is there already stays
    assert again.buckets == 8 and again.read().where("value = 'new'").count() == 1
    again.merge(rows([]), lambda current: rows([]), 4)
    assert again.read().count() == 100
