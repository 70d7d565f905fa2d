"""Read and write web pages as dictionary-compressed WARC archives with deduplicated payloads.

Tasks stream their files through ``pyarrow.fs``, so an archive can be stored on a shared mount, HDFS or an object
store, and its files can be larger than memory.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.llm.batches import SLICE_BYTES, column, slice_batches, transform
from dunlake.llm.sampling import sample_by_hash
from dunlake.llm.warc_format import (
    Record,
    build_dictionary_frame,
    serialise_headers,
    payload_digest,
    read_records,
    make_record_compressor,
    split_message,
    train_dictionary,
)
from dunlake.operators.joins import lookup_join
from dunlake.storage import Storage, materialize

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MISSING_URL = "about:invalid"
_UNSAFE_FIELD_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_SAMPLE_RECORD_BYTES = 2**14
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "payload binary, file string, offset bigint, length bigint"
)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    parts = urlsplit(quote(uri, safe=":/@"))
    return FileSystem.from_uri(
        f"{'s3' if parts.scheme == 's3a' else parts.scheme}://{parts.netloc}{parts.path}"
    )


def _make_record_id(
    page_id: int | None, url: str | None, digest: str, warc_date: str
) -> str:
    page_key = url if page_id is None else page_id
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date} {digest} {page_key}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return (
        _MISSING_URL
        if url is None
        else _UNSAFE_FIELD_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)
    )


def _serialise_page(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": RESPONSE if original is None else REVISIT,
        "WARC-Record-ID": _make_record_id(page_id, url, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_headers = serialise_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if original is None:
        return Record(fields, http_headers + payload).serialise()
    # Replay tools look up the original record by URI and date rather than by record ID.
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original["page_id"], None, digest, warc_date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return Record(fields | revisit_fields, http_headers).serialise()


def _serialise_pages(
    warc_date: str, pages: pa.Table | pa.RecordBatch
) -> Iterator[bytes]:
    columns = (
        pages[name].to_pylist() for name in ("page_id", "url", "text", "original")
    )
    return (_serialise_page(warc_date, *page) for page in zip(*columns))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the ID and URL of the first page with the same payload. Only duplicate payloads are joined."""
    pages = pages.withColumn("digest", F.unhex(F.sha2("text", 256)))
    agg_exprs = [
        F.min(F.struct("page_id", "url")).alias("earliest"),
        F.max("page_id").alias("last_id"),
    ]
    eligible = pages.filter(
        F.isnotnull("page_id") & (F.length("text") >= min_revisit_bytes)
    )
    duplicates = materialize(
        eligible.groupBy("digest")
        .agg(*agg_exprs)
        .filter("earliest.page_id < last_id")
        .drop("last_id")
    )
    original = F.when(F.col("earliest.page_id") < F.col("page_id"), F.col("earliest"))
    return lookup_join(pages, duplicates, "digest").select(
        "page_id", "url", "text", original.alias("original")
    )


def _write_files(
    pages: DataFrame, staging_uri: str, dictionary: bytes, warc_date: str, level: int
) -> None:
    """Write one file per non-empty partition. Files are renamed into place once complete, and retries overwrite them."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        records = chain.from_iterable(
            _serialise_pages(warc_date, batch) for batch in slice_batches(batches)
        )
        if (first_record := next(records, None)) is None:
            return
        fs, staging_path = _resolve_filesystem(staging_uri)
        attempt_path = f"{staging_path}/attempts/{uuid.uuid4().hex}"
        with fs.open_output_stream(
            attempt_path, compression=None, buffer_size=SLICE_BYTES
        ) as sink:
            sink.write(build_dictionary_frame(dictionary))
            for frame in map(
                make_record_compressor(dictionary, level).compress,
                chain([first_record], records),
            ):
                sink.write(frame)
        fs.move(
            attempt_path,
            f"{staging_path}/archive/part-{TaskContext.get().partitionId():05d}.warc.zst",
        )
        yield [[1]]

    transform(pages, write_partition, "n_files int").write.save(
        format="noop", mode="append"
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    sample_records: int = 2000,
    dictionary_bytes: int = 110 * 2**10,
    level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per page to ``.warc.zst`` files in a new ``folder``, which is published atomically.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a ``response``
    and the others become ``revisit`` records that refer to it. Rows with that same ID or a null ID are also
    responses. IDs are integers, and other columns are ignored. Null payloads are written as empty, payloads are
    never truncated, and spaces and control characters in URLs are percent-encoded. Empty input gives an empty folder.

    The dictionary is trained on the first 16 kB of up to ``sample_records`` pages; it affects only file size.
    """
    storage = Storage(pages.sparkSession, folder)
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    if storage.exists(folder):
        raise FileExistsError(folder)
    pages = pages.select(
        column(id_column).cast("bigint").alias("page_id"),
        F.make_valid_utf8(column(url_column).cast("string")).alias("url"),
        F.coalesce(column(payload_column).cast("binary"), F.lit(b"")).alias("text"),
    )
    truncated = pages.withColumns(
        {"text": F.substring("text", 1, _SAMPLE_RECORD_BYTES), "original": F.lit(None)}
    )
    sample = list(
        _serialise_pages(
            warc_date,
            sample_by_hash(
                truncated, F.struct("page_id", "url"), sample_records
            ).toArrow(),
        )
    )
    dictionary = train_dictionary(
        sample or [_serialise_page(warc_date, None, None, b"", None)], dictionary_bytes
    )

    with storage.staging_folder(
        storage.qualified(folder).rpartition("/")[0]
    ) as staging_uri:
        for subfolder in ("attempts", "archive"):
            storage.make_folder(f"{staging_uri}/{subfolder}")
        _write_files(
            _with_originals(pages, min_revisit_bytes),
            staging_uri,
            dictionary,
            warc_date,
            level,
        )
        storage.move(f"{staging_uri}/archive", folder)


def _record_to_row(record: Record) -> tuple:
    fields, (http_fields, payload) = record.fields, split_message(record.block)
    url = fields["warc-target-uri"]
    expected_digest = fields.get("warc-payload-digest", "")
    if fields["warc-type"] == REVISIT:
        size = http_fields.get("content-length")
        digest = expected_digest.removeprefix("sha1:")
        payload = None
    else:
        size = len(payload)
        digest = payload_digest(payload)
        if expected_digest.startswith("sha1:") and expected_digest != f"sha1:{digest}":
            raise ValueError(f"the payload of {url} does not match its digest")
    numeric_fields = (fields.get("page-id"), fields.get("refers-to-page-id"), size)
    page_id, original_id, size = (
        None if value is None else int(value) for value in numeric_fields
    )
    return (
        page_id,
        None if url == _MISSING_URL else url,
        fields["warc-type"],
        original_id,
        size,
        digest,
        payload,
    )


def _read_file(uri: str) -> Iterable[Sequence]:
    fs, path = _resolve_filesystem(uri)
    rows, batch_bytes = [], 0
    with fs.open_input_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    ) as source:
        for offset, length, record in read_records(source):
            if record.fields["warc-type"] in (RESPONSE, REVISIT):
                rows.append((*_record_to_row(record), uri, offset, length))
                batch_bytes += len(record.block)
            if batch_bytes >= SLICE_BYTES:
                yield list(zip(*rows))
                rows, batch_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc.zst`` files, with their file, offset and length.

    Each row has ``page_id``, ``url``, ``record_type``, and the ``payload_bytes`` and ``payload_digest`` of its full
    payload. Responses include the ``payload``, verified against its digest. For revisits, ``refers_to`` is the ID of
    the page that stores it.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.zst").select(
        "path"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return chain.from_iterable(
            _read_file(uri) for batch in batches for uri in batch["path"].to_pylist()
        )

    return transform(files, read_partition, _RECORD_SCHEMA)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read each archived page's ``page_id``, ``url`` and full ``payload``, resolving revisits to their responses.

    A revisit whose response is not in the folder has a null payload. An empty archive returns no rows.
    """
    records = read_archive(spark, folder)
    join_keys = ["refers_to", "payload_digest"]
    responses = records.filter(F.col("record_type") == RESPONSE)
    revisits = materialize(
        records.filter(F.col("record_type") == REVISIT).select(
            "page_id", "url", *join_keys
        )
    )
    originals = responses.select(
        F.col("page_id").alias("refers_to"), "payload_digest", "payload"
    )
    originals = originals.join(
        revisits.select(*join_keys).distinct(), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    page_columns = ["page_id", "url", "payload"]
    return responses.select(*page_columns).union(
        lookup_join(revisits, originals, join_keys).select(*page_columns)
    )
