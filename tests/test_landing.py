"""Tests for writing snapshots to the landing zone and reading them back."""

from datetime import date

from dunlake.sources.landing import land_snapshots, read_landed
from tests.support import executed_plan, rows_of


def test_compressed_snapshot_dates_round_trip_without_per_record_regex(spark, tmp_path):
    bronze_dir = tmp_path / "eventdate=1999-01-01" / "snapshot=7_lake"
    lines_df = spark.range(2).selectExpr(
        "'clients' AS table_name",
        "date_add(DATE '2025-01-31', int(id)) AS eventdate",
        "timestamp_micros(id * 10 - 5) AS landed_at",
        "0 AS run_id",
        "to_json(array(struct(id AS client_id))) AS json",
    )
    land_snapshots(lines_df, str(bronze_dir), compression="snappy")
    assert len(list(bronze_dir.glob("**/part-*.snappy"))) == 2
    landed_df = read_landed(spark, str(bronze_dir), "clients")
    actual = rows_of(
        landed_df.selectExpr("client_id", "eventdate", "unix_micros(landed_at)")
    )
    assert actual == [("0", date(2025, 1, 31), -5), ("1", date(2025, 2, 1), 5)]
    assert "regexp" not in executed_plan(landed_df)
