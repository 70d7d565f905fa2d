import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from dunlake.llm.warc import read_archive, read_pages, write_archive
from dunlake.llm.warc_format import Record, read_records
from dunlake.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import sort_rows, rows_of

CAPTURED_AT = datetime(2025, 7, 1, 12, tzinfo=UTC)


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id bigint, url string, html string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "pages"
    rows = [
        (
            n,
            f"https://example.org/{n}",
            f"<html><body>{generate_text(n % 290, 60)}</body></html>",
        )
        for n in range(300)
    ]
    write_archive(
        make_pages_df(spark, rows).coalesce(1),
        str(archive_dir),
        CAPTURED_AT,
        dictionary_bytes=8192,
    )
    (warc_path,) = archive_dir.iterdir()
    return warc_path


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, spread_out, tmp_path, min_bytes):
    payloads = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ]
    rows = [(n, f"http://é.org/{n}", html) for n, html in enumerate(payloads * 3)]
    rows += [rows[3], rows[20], (None, None, "one"), (-1, "", "x" * 5000)]
    archive_dir = str(tmp_path / "50% of a crawl")
    write_archive(
        with_conflicting_columns(make_pages_df(spark, rows), "text", "original"),
        archive_dir,
        CAPTURED_AT,
        min_revisit_bytes=min_bytes,
    )

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, text in rows
            if other_id is not None and (text or "") == (html or "")
        )
        is_revisit = page_id not in (None, original_id) and len(payload) >= min_bytes
        record_fields = (
            ("revisit", original_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, url, len(payload), digest, *record_fields))
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert rows_of(read_archive(spark, archive_dir), *columns) == sort_rows(expected)
    assert rows_of(read_pages(spark, archive_dir)) == sort_rows(
        (*row[:2], (row[2] or "").encode()) for row in rows
    )
    assert [path.name for path in tmp_path.iterdir()] == ["50% of a crawl"]


def test_each_record_is_an_independent_zstd_frame_using_the_shared_dictionary(
    spark, archive
):
    data = archive.read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + dictionary_size])
    assert magic == 0x184D2A5D and archive.name.endswith(".warc.zst")
    headers, size_without_dictionary = {}, 0
    for page_id, offset, length in rows_of(
        read_archive(spark, str(archive.parent)), "page_id", "offset", "length"
    ):
        frame = data[offset : offset + length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        content = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        headers[page_id] = Record.parse(content).fields
        size_without_dictionary += len(zstandard.compress(content))
    assert len(data) < 0.7 * size_without_dictionary
    assert len({fields["warc-record-id"] for fields in headers.values()}) == 300
    assert headers[295]["warc-refers-to"] == headers[5]["warc-record-id"]
    assert (
        headers[295]["warc-refers-to-target-uri"]
        == headers[5]["warc-target-uri"]
        == "https://example.org/5"
    )
    assert headers[295]["warc-refers-to-date"] == headers[5]["warc-date"]
    assert headers[295]["warc-date"] == "2025-07-01T12:00:00Z"


def test_corrupt_archive_raises(archive):
    # Deliberately corrupt the archive by truncating it or flipping a bit.
    data = archive.read_bytes()
    for corrupt_data in (
        data[:-3],
        data[:100],
        data[:-30] + bytes([data[-30] ^ 1]) + data[-29:],
    ):
        with pytest.raises((EOFError, zstandard.ZstdError)):
            list(read_records(io.BytesIO(corrupt_data)))


def test_url_escaping_prevents_header_injection(spark, tmp_path):
    write_archive(
        make_pages_df(spark, [(1, "http://a/ b\r\nWARC-Type: revisit", "x")]),
        f"{tmp_path}/one",
        CAPTURED_AT,
    )
    actual = rows_of(read_archive(spark, f"{tmp_path}/one"), "url", "record_type")
    assert actual == [("http://a/%20b%0D%0AWARC-Type:%20revisit", "response")]


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    write_archive(make_pages_df(spark, []), f"{tmp_path}/none", CAPTURED_AT)
    assert (
        rows_of(read_archive(spark, f"{tmp_path}/none"))
        == rows_of(read_pages(spark, f"{tmp_path}/none"))
        == []
    )
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, []), f"{tmp_path}/none", CAPTURED_AT)
