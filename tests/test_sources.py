"""Raw delivery formats: tables written as JSON lines or quoted CSV to a
scratch folder read back equal to the Parquet tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from ratescope.operators.outcomes import drop_header_rows
from ratescope.sources.schemas import HOSPITAL_REPORT_COLUMNS, REVIEWS
from ratescope.sources.tables import (
    project_fields,
    read_table,
    scan_csv_named,
    scan_csv_records,
    scan_json_records,
    scan_lexicon,
)


def test_json_lines_round_trip(spark, data_root, scratch_dir):
    reviews = read_table(spark, f"{data_root}/odd", "reviews")
    reviews.write.json(f"{scratch_dir}/reviews_json")
    back = scan_json_records(spark, f"{scratch_dir}/reviews_json", REVIEWS)
    assert_same_rows(back.toPandas(), reviews.toPandas())


def test_json_malformed_line_fails(spark, scratch_dir):
    path = f"{scratch_dir}/bad.json"
    with open(path, "w") as fh:
        fh.write('{"review_id": "a", "stars": 4.0}\n{"review_id": "b", "stars": \n')
    with pytest.raises(Exception):
        scan_json_records(spark, path, REVIEWS).collect()


def test_quoted_csv_by_position(spark, data_root, scratch_dir):
    reports = read_table(spark, f"{data_root}/odd", "hospital_reports")
    reports.write.option("header", True).option("escape", '"').csv(f"{scratch_dir}/reports_csv")
    picked = scan_csv_records(
        spark,
        f"{scratch_dir}/reports_csv",
        {0: "hospital_pk", 7: "zip", 11: "capacity", 14: "used"},
    )
    expected = project_fields(
        reports,
        {
            "hospital_pk": "hospital_pk",
            "zip": "zip",
            "total_beds_7_day_avg": "capacity",
            "inpatient_beds_used_7_day_avg": "used",
        },
    )
    assert_same_rows(picked.toPandas(), expected.toPandas())


def test_csv_named_keeps_repeated_headers_for_removal(spark, data_root, scratch_dir):
    reports = read_table(spark, f"{data_root}/odd", "hospital_reports")
    reports.write.option("header", True).option("escape", '"').csv(f"{scratch_dir}/reports_csv")
    named = scan_csv_named(spark, f"{scratch_dir}/reports_csv")
    assert named.columns == HOSPITAL_REPORT_COLUMNS
    assert_same_rows(named.toPandas(), reports.toPandas())
    assert drop_header_rows(named).count() == drop_header_rows(reports).count() < reports.count()


def test_lexicon_csv_keeps_every_row(spark, data_root, scratch_dir):
    lexicon = read_table(spark, f"{data_root}/odd", "lexicon")
    lexicon.write.option("header", False).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(f"{scratch_dir}/lexicon_csv")
    back = scan_lexicon(spark, f"{scratch_dir}/lexicon_csv")
    assert_same_rows(back.toPandas(), lexicon.where(F.col("term").isNotNull()).toPandas())
