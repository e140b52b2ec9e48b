"""The CSV feed reader: header order, quoting, NA and bad values."""

import datetime as dt

import pytest

from parkflow.sources.tables import read_feed_csv


def test_reads_typed_columns_by_header(spark, tmp_path):
    # Made-up feed lines for the test, with a reordered header and odd values.
    (tmp_path / "a.csv").write_text(
        "latitude,timestamp,carsList,longitude,total_cars\n"
        '55.6761,2026-04-01 06:02:11,"[1, 2]",12.5683,2\n'
        "55.7,2026-04-01 06:03:11.25 UTC,NA,12.5,NA\n"
        'abc,2026-02-30 06:00:00,"[3]",12.5,x\n'
    )
    rows = sorted(read_feed_csv(spark, str(tmp_path)).collect(), key=lambda r: (r.ts is None, r.ts or dt.datetime.min))
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2026, 4, 1, 6, 2, 11), 55.6761, 12.5683, 2, "[1, 2]"),
        (dt.datetime(2026, 4, 1, 6, 3, 11, 250000), 55.7, 12.5, None, None),
        (None, None, 12.5, None, "[3]"),
    ]


def test_files_of_a_folder_may_order_columns_differently(spark, tmp_path):
    # Made-up feed files for the test.
    (tmp_path / "a.csv").write_text('timestamp,latitude,longitude,total_cars,carsList\n2026-04-01 06:00:00,32.1,34.8,1,"[7]"\n')
    (tmp_path / "b 2.csv").write_text('\ufefflongitude,latitude,carsList,total_cars,timestamp\r\n34.9,32.2,"[8, 9]",2,2026-04-01 07:00:00\r\n')
    (tmp_path / "empty.csv").write_text("")
    rows = read_feed_csv(spark, str(tmp_path)).orderBy("ts").collect()
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2026, 4, 1, 6), 32.1, 34.8, 1, "[7]"),
        (dt.datetime(2026, 4, 1, 7), 32.2, 34.9, 2, "[8, 9]"),
    ]


def test_a_file_without_a_header_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("2026-04-01 06:00:00,32.1,34.8,1,[]\n")
    with pytest.raises(ValueError, match="lacks"):
        read_feed_csv(spark, str(tmp_path))


def test_small_coordinates_with_exponents(spark, tmp_path):
    # Made-up feed lines for the test: how doubles close to 0 are exported, and a number with junk.
    (tmp_path / "a.csv").write_text("timestamp,latitude,longitude,total_cars,carsList\n2026-04-01 06:00:00,5.0E-4,-1e-7,1,[]\n2026-04-01 07:00:00,5E,1.5e+1,1e1,[]\n")
    rows = read_feed_csv(spark, str(tmp_path)).orderBy("ts").collect()
    assert [(r.latitude, r.longitude, r.total_cars) for r in rows] == [(0.0005, -1e-7, 1), (None, 15.0, None)]
