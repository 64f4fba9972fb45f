"""All pages in these tests are synthetic, and some WACZ packages are intentionally corrupted."""

import gzip
import json
import zipfile
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from martwright.llm import archive_writer
from martwright.llm.archive_reader import read_archives, read_index, read_records
from martwright.llm.archive_writer import write_archives
from martwright.llm.definitions import ARCHIVED_PAGES_SQL
from martwright.llm.queries import archived_pages
from martwright.llm.warc_records import format_record, format_index_line, parse_record
from martwright.llm.zip_directory import ArchiveError, list_members, stream_member
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    assert_agrees_with_sql,
    prose,
    write_corpus,
)
from tests.support import create_df, collect_sorted_rows


def write_third_party_package(
    path: Path, index_name: str, archive_method: int = zipfile.ZIP_STORED
) -> None:
    """Write three uncompressed records, indexed with string offsets and lengths as some crawlers do."""
    archive = b""
    lines = [b'!meta 0 {"format": "cdxj"}\n']
    for i in range(3):
        fields = {
            "WARC-Type": "resource",
            "WARC-Target-URI": f"http://{path.stem}.test/{i}",
        }
        record = gzip.decompress(format_record(fields, b"%d\r\n\r\n" % i, 1))
        location = {
            "offset": str(len(archive)),
            "length": str(len(record)),
            "filename": "a.warc",
        }
        lines.append(
            format_index_line(fields["WARC-Target-URI"], "2024", **location).encode()
        )
        archive += record
    content = b"".join(
        map(gzip.compress, lines) if index_name.endswith(".gz") else lines
    )
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(index_name, content, zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc", archive, archive_method)


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_locates_every_member(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 8)
    contents = {"empty": b"", "é/stored": b"PK\x05\x06" * 50, "deflated": b"abc" * 999}
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = b"PK\x05\x06" + b"looks like the end record" * 2
        for name, content in contents.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if name == "deflated" else None
            )
    data = bytearray((tmp_path / "a.zip").read_bytes())
    assert (b"PK\x06\x06" in data) == zip64
    if zip64:
        eocd_offset = data.index(b"PK\x06\x07") + 20
        data[eocd_offset + 8 : eocd_offset + 20] = b"\xff" * 12
    file = pa.BufferReader(data)
    assert {
        m.name: b"".join(stream_member(file, m)) for m in list_members(file)
    } == contents
    for size in (0, 10, len(data) - 1):
        with pytest.raises(ArchiveError):
            list_members(pa.BufferReader(data[:size]))


def test_parses_folded_headers_and_chunked_bodies():
    response = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n"
    response += b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    fields = {"Content-Type": "application/http", "Note": "one\r\n  two"}
    record = parse_record(format_record(fields, response, 1))
    assert (record.fields["note"], record.status, record.payload) == (
        "one two",
        404,
        b"abc",
    )


def test_archived_pages_match_reference_sql(spark, sample):
    assert_agrees_with_sql(archived_pages(spark, sample), sample, ARCHIVED_PAGES_SQL)


def test_duplicate_payloads_become_revisit_records(spark, as_if_large, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, "é" * 500, "x" * 999, "\r\n\r\nWARC/1.1\r\n" * 99]
    htmls = [*htmls, prose("long", 400_000)] * 2 + ["y" * 1000] * 300
    pages = [(i - 5, "http://a.test/", html) for i, html in enumerate(htmls)]
    data_dir = write_corpus(tmp_path, pages=pages)
    result_df = archived_pages(spark, data_dir, str(tmp_path / "out put%20"))
    assert_agrees_with_sql(result_df, data_dir, ARCHIVED_PAGES_SQL)


def test_packages_are_readable_by_standard_tools_and_at_any_split_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive_writer, "RECORDS_PER_MEMBER", 8)
    large_payload = "z" * 1000
    rows = [
        (page_id, f"https://www.a.test/{page_id}", prose(page_id, 20))
        for page_id in range(20)
    ]
    edge_case_rows = [
        (20, None, large_payload),
        (20, None, large_payload),
        (None, "a b\r\nX: y", large_payload),
    ]
    pages_df = (
        create_df(spark, rows + edge_case_rows, TABLE_SCHEMAS["pages"])
        .withColumn("digest", lit(1))
        .coalesce(1)
    )
    assert write_archives(pages_df, str(tmp_path)) == 23
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))

    (path,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(path) as package:
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"
        assert (
            gzip.decompress(package.read("archive/data-00002.warc.gz")).count(
                b"WARC/1.1"
            )
            == 7
        )

    index_df = read_index(spark, str(tmp_path), split_bytes=97)
    columns = ["page_id", "url", col("payload").cast("string")]
    assert collect_sorted_rows(
        read_records(index_df, split_bytes=500).select(columns)
    ) == [
        *rows,
        *edge_case_rows[:2],
        (None, "a%20b%0D%0AX:%20y", None),
    ]
    filtered_df = read_records(index_df.where(col("url").endswith("/7")))
    assert collect_sorted_rows(filtered_df.select(columns)) == [rows[7]]


def test_reads_third_party_packages(spark, tmp_path):
    write_third_party_package(tmp_path / "a.wacz", "indexes/index.cdx.gz")
    write_third_party_package(tmp_path / "b.wacz", "indexes/index.cdxj")
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)).select("url", "payload")
    ) == [
        (f"http://{host}.test/{n}", b"%d\r\n\r\n" % n)
        for host in "ab"
        for n in range(3)
    ]


@pytest.mark.parametrize(
    "index, method, problem",
    [
        ("notes", zipfile.ZIP_STORED, "no index"),
        ("indexes/a.cdx", zipfile.ZIP_DEFLATED, "whole"),
    ],
)
def test_unreadable_package_error_includes_file_name(
    spark, tmp_path, index, method, problem
):
    write_third_party_package(tmp_path / "bad.wacz", index, method)
    with pytest.raises(PythonException, match=f"bad.wacz cannot be read.*{problem}"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert archived_pages(spark, write_corpus(tmp_path)).collect() == []
