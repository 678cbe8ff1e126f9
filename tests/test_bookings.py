"""Test destination models on held-out users, sketches against exact statistics, and data ingestion."""

import csv
import logging
import math
from pathlib import Path

import numpy as np
import pytest
from modelyard.plans.bookings.ingest import SOURCES, load_booking_files, source_schema
from modelyard.sources.tables import read_table
from modelyard.sources.versions import VersionedFolder
from tests.compare import assert_rows_equal, close
from tests.tables import write_table


def read_exported_rows(spark, output_dir: str) -> list[tuple]:
    rows = []
    for path in sorted(
        Path(VersionedFolder(spark, output_dir).current().path("export")).glob("*.csv")
    ):
        header, *records = csv.reader(path.read_text(encoding="utf-8").splitlines())
        assert header == ["id", "country"]
        rows += map(tuple, records)
    return rows


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("ranking"))


def test_failed_load_preserves_previous_tables(spark, tmp_path):
    for source in SOURCES:
        (tmp_path / f"{source}.csv").write_text(
            ",".join(source_schema(source).names) + " \n"
        )
    (tmp_path / "feature_scores.csv").write_text(
        ',features,importance-mean\n0,"",NaN\n1,,NaN\n2,"é,😀",\n'
    )
    column_stats_df = load_booking_files(spark, str(tmp_path), f"{tmp_path}/out")
    expected = [
        ("row_no", 3, 0, 3, None),
        ("features", 3, 1, 2, 3),
        ("importance_mean", 3, 1, 1, None),
    ]
    assert_rows_equal(column_stats_df.where("n_rows > 0").drop("source"), expected)
    assert column_stats_df.count() == sum(
        len(source_schema(source)) for source in SOURCES
    )
    (tmp_path / "countries.csv").write_text("country_destination\nXA\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        load_booking_files(spark, str(tmp_path), f"{tmp_path}/out")
    assert (
        VersionedFolder(spark, f"{tmp_path}/out").current().read("countries").count()
        == 0
    )
