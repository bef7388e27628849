"""Tests for the file and paginated API readers. Malformed lines and pages are synthetic."""

import gzip
from datetime import date
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tripyard.schemas import INTEGER, NUMBER, TEXT, TIME, YELLOW, build_schema
from tripyard.sources import pages
from tripyard.sources.csv_files import infer_column_types, read_csv, read_csv_inferred
from tripyard.sources.csv_lines import parse_lines
from tripyard.sources.monthly import MonthlyFiles
from tripyard.sources.pages import PaginationConfig
from tripyard.sources.parquet_files import read_with_schema_drift


def test_month_range_is_inclusive_and_skips_unrelated_files(spark, tmp_path):
    for period in ("2020-12", "2021-01", "2021-03", "2021-04", "2021-13", "latest"):
        (tmp_path / f"yellow_tripdata_{period}.csv").touch()
    (tmp_path / "green_tripdata_2021-02.csv").touch()
    files = MonthlyFiles(str(tmp_path), "csv")
    files_by_month = files.find(spark, YELLOW, date(2021, 1, 15), date(2021, 3, 1))
    assert list(files_by_month) == [date(2021, 1, 1), date(2021, 3, 1)]


@pytest.mark.parametrize(
    ("name", "encode"), [("a.csv", bytes), ("a.csv.gz", gzip.compress)]
)
def test_typed_csv_preserves_strings_and_nullable_integers(
    spark, tmp_path, name, encode
):
    (tmp_path / name).write_bytes(
        encode('ID,Name\n1,NA\n," É, ""x"" "\n3,""\n'.encode())
    )
    df = read_csv(spark, str(tmp_path / name), build_schema(id=INTEGER, name=TEXT))
    assert collect_sorted_rows(df) == [(1, "NA"), (3, None), (None, ' É, "x" ')]


def test_plain_and_gzip_csv_load_identically(spark, tmp_path):
    content = b'id,name\n1.0,"N\n"\n9007199254740993.0,"a\r\nb"\n'
    (tmp_path / "a.csv").write_bytes(content)
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(content))
    for names in (["a.csv"], ["a.csv.gz"], ["a.csv", "a.csv.gz"]):
        paths = [f"{tmp_path}/{name}" for name in names]
        df = read_csv(spark, paths, build_schema(id=INTEGER, name=TEXT))
        assert collect_sorted_rows(df) == sorted(
            [(1, "N\n"), (2**53 + 1, "a\r\nb")] * len(names)
        )


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("name,id\n1,2\n", "FAILED_READ_FILE"),
        ("id,name\nx,y\n", "id is no bigint: x"),
        ("id,name\n1.5,y\n", "id is no bigint: 1.5"),
    ],
)
def test_typed_csv_raises_on_schema_mismatch(spark, tmp_path, text, error):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match=error):
        read_csv(
            spark, str(tmp_path / "a.csv"), build_schema(id=INTEGER, name=TEXT)
        ).collect()


def test_schema_inference_scans_all_values_in_all_files(spark, tmp_path):
    header = "whole,mixed,time,junk,padded,no.values\n"
    (tmp_path / "a.csv").write_text(header + "1,1,2021-03-14 02:30:00,1,1,\n")
    (tmp_path / "b.csv").write_text(header + "-2,1.0,,x, 2,\n")
    column_types = collect_sorted_rows(
        infer_column_types(read_csv(spark, str(tmp_path))), "column_position", "kind"
    )
    assert [dtype for _, dtype in column_types] == [
        "integer",
        "float",
        "timestamp",
        "text",
        "text",
        "text",
    ]
    assert collect_sorted_rows(read_csv_inferred(spark, str(tmp_path)))[0] == (
        -2,
        1.0,
        None,
        "x",
        " 2",
        None,
    )


def test_schema_inference_handles_quoted_newlines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"two\nlines"\n2,one\n')
    assert collect_sorted_rows(read_csv_inferred(spark, str(tmp_path))) == [
        (1, "two\nlines"),
        (2, "one"),
    ]


def test_parse_lines_skips_headers_and_blanks_and_reports_first_error(frame):
    expected_reasons = {
        "1.0,.50,2021-01-01 00:00:00": None,
        ",,": None,
        "1,2": "field_count",
        "1,2,,,": "field_count",
        " 1,x,": "id",
        "1,1e3,": "fare",
        "1,2,2021-02-30 00:00:00": "at",
    }
    lines_df = frame(
        "line_text string",
        *((line,) for line in [*expected_reasons, "", "VendorID,fare,at"]),
    )
    parsed_df = parse_lines(lines_df, build_schema(id=INTEGER, fare=NUMBER, at=TIME))
    assert (
        dict(collect_sorted_rows(parsed_df, "line_text", "reason")) == expected_reasons
    )


def test_schema_drift_reader_matches_columns_by_name_and_widens_types(spark, tmp_path):
    input_dir = tmp_path / "with space"
    input_dir.mkdir()
    pq.write_table(pa.table({"id": [1], "seats": [2]}), input_dir / "a.parquet")
    pq.write_table(
        pa.table({"fee": [1.25], "seats": [1.5], "ID": [2]}), input_dir / "b.parquet"
    )
    df = read_with_schema_drift(spark, [str(input_dir), f"{tmp_path}/none_*.parquet"])
    assert df.dtypes == [("id", "bigint"), ("seats", "double"), ("fee", "double")]
    assert collect_sorted_rows(df) == [(1, 2.0, None), (2, 1.5, 1.25)]


def test_schema_drift_reader_raises_when_no_files_match(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_with_schema_drift(spark, [f"{tmp_path}/*.parquet"])


def test_pages_are_fetched_in_batches_until_empty_unreadable_or_missing(
    frame, tmp_path
):
    feeds = {
        1: ["[1, 1]"] * 7 + ["[]", "[9]"],
        2: ["[1]", "<html>", "[9]"],
        3: ["[1]", "[1]"],
        4: [],
    }
    for feed_id, bodies in feeds.items():
        for page_number, body in enumerate(bodies, start=1):
            (tmp_path / f"{feed_id}-{page_number}").write_text(body)
    urls = ((feed_id, f"{tmp_path.as_uri()}/{feed_id}-{{page}}") for feed_id in feeds)
    endpoints_df = frame("feed_id bigint, url string", *urls)

    pages_df = pages.fetch_pages(
        endpoints_df, f"{tmp_path}/waves", PaginationConfig(first_wave=2)
    )
    end_pages_df = pages.find_end_pages(pages_df)
    expected = [
        (1, 8, "empty"),
        (2, 2, "unreadable"),
        (3, 3, "missing"),
        (4, 1, "missing"),
    ]
    assert collect_sorted_rows(end_pages_df) == expected
    record_counts_df = (
        pages.extract_page_records(pages_df, end_pages_df).groupBy("feed_id").count()
    )
    assert collect_sorted_rows(record_counts_df) == [(1, 14), (2, 1), (3, 2)]


@pytest.fixture
def download_after(monkeypatch):
    """Return a helper that downloads one page from an endpoint that first fails with the given HTTP codes."""

    def download(*status_codes):
        pending_codes = list(status_codes)
        real_urlopen = pages.urlopen

        def flaky_urlopen(url, timeout):
            if pending_codes:
                raise HTTPError(url, pending_codes.pop(), "failed", None, None)
            return real_urlopen(url, timeout=timeout)

        monkeypatch.setattr(pages, "urlopen", flaky_urlopen)
        requests = pa.record_batch({"page_number": [1], "url": ["data:,[1]"]})
        (responses,) = PaginationConfig(backoff_seconds=0).downloader()(
            iter([requests])
        )
        return responses["body"].to_pylist()

    return download


def test_retries_transient_errors_but_not_missing_pages(download_after):
    assert download_after(503, 429) == ["[1]"]
    assert download_after(404) == [None]


def test_exhausted_retries_raise_instead_of_ending_pagination(download_after):
    with pytest.raises(ConnectionError, match="503"):
        download_after(503, 503, 503)
