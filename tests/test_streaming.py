"""Tests that streaming results match batch results despite restarts, replays and out-of-order input."""

import math
import random
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from modelyard.plans.futures.queries import resample_candles
from modelyard.sources.tables import read_table
from modelyard.streaming.candles import load_candle_files, maintain_hourly_candles
from tests.compare import assert_rows_equal
from tests.tables import read_rows, write_table


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (output_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def interrupted(spark, odd_dir, tmp_path) -> Callable[..., DataFrame]:
    """Return a runner that streams two thirds of a shuffled table, simulates a crash, and restarts with the rest."""

    def run_with_restart(
        run_stream: Callable[..., DataFrame], table: str, *args: str
    ) -> DataFrame:
        rows = read_rows(odd_dir, table)
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "out"
        random.Random(0).shuffle(rows)
        write_table(input_dir, table, rows[0::3], "first")
        write_table(input_dir, table, rows[1::3], "second")
        run_stream(spark, str(input_dir), str(output_dir), *args, files_per_batch=1)
        delete_last_commit(output_dir)
        write_table(input_dir, table, rows[2::3], "third")
        return run_stream(
            spark, str(input_dir), str(output_dir), *args, files_per_batch=1
        )

    return run_with_restart


def test_hourly_candles_match_batch_after_restart(spark, odd_dir, interrupted):
    actual = interrupted(maintain_hourly_candles, "futures_candles")
    assert_rows_equal(
        actual.drop("last_time"),
        resample_candles(spark, odd_dir).where("grain = 'hour'").drop("grain"),
    )


def test_candle_files_are_loaded_exactly_once(spark, tmp_path):
    header = "basket_id,Timestamp,Ticker Full Name,Close Candle\n"
    input_dir = tmp_path / "inbox"
    time = datetime(2021, 3, 14, 2, 30)
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f'{header}1,{time},"",2\n1,soon,A,3\n1,{time},,4\n'
    )
    load_candle_files(spark, str(input_dir), f"{tmp_path}/out")
    delete_last_commit(tmp_path / "out")
    (input_dir / "b.csv").write_text(f"{header}1,{time},A,4\n1,{time},A,NaN\n")
    expected = [
        (1, "2021-03", "loaded", 2, 2, time, time, 3.0),
        (1, "2021-03", "no_ticker", 1, 0, time, time, None),
        (1, "2021-03", "bad_price", 1, 1, time, time, None),
        (1, "unknown", "no_time", 1, 1, None, None, None),
    ]
    for _ in range(2):
        assert_rows_equal(
            load_candle_files(spark, str(input_dir), f"{tmp_path}/out"), expected
        )


def test_malformed_candle_lines_are_quarantined_verbatim_with_lf_or_crlf(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    time = "2021-03-14 02:30:00"
    lines = [
        "basket_id,Timestamp,Ticker Full Name,Close Candle",
        f"1,{time},A,2",
        f"1,{time},A",
        f"1,{time},A,n/a",
        "",
    ]
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes("\n".join(lines).encode())
    (input_dir / "b.csv").write_bytes("\r\n".join(lines).encode())
    load_candle_files(spark, str(input_dir), f"{tmp_path}/out")
    output_df = spark.read.parquet(f"{tmp_path}/out/table")
    expected = [
        ("loaded", 2.0, None, None),
        ("malformed", None, None, lines[2]),
        ("bad_price", None, "n/a", None),
    ]
    assert_rows_equal(
        output_df.select(
            "status", "close_price", "written.close_price", "written.malformed_line"
        ),
        expected * 2,
    )
