"""Write web pages as WARC archives, with a request, a response and a metadata record per page.

A payload shared by several pages is stored once, and the other pages get revisit records.
Duplicates are detected from digests alone, so even a payload shared by a third of all pages is
never shuffled to a single partition.
"""

import gzip
import json
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.utc import as_utc
from wickline.llm.documents import shuffle_join
from wickline.llm.storage import new_folder, published, task_file_name
from wickline.llm.warc_format import format_fields, format_message, format_record
from wickline.runtime import materialize

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DEFAULT_TARGET_URI = "about:blank"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_URI_PARTS = re.compile(
    r"(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?(?P<host>[^/?#]*))?(?P<path>[^#]*)"
)
_FIELDS_CONTENT_TYPE = "application/warc-fields"


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(key_parts))}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_PUNCTUATION) if url else _DEFAULT_TARGET_URI


def _format_capture_records(
    page: dict, copy_index: int, payload: bytes, original: dict | None, date: str
) -> Iterator[bytes]:
    """Yield the three records of a capture, as a revisit of ``original`` if one is given."""
    uri = _target_uri(page["url"])
    capture_id = _record_id(page, copy_index)

    def build_record(
        record_type: str, record_id: str, fields: dict, block: bytes
    ) -> bytes:
        common_fields = {
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return format_record(
            {"WARC-Type": record_type, **common_fields, **fields}.items(), block
        )

    def build_companion(record_type: str, content_type: str, block: bytes) -> bytes:
        fields = {"WARC-Concurrent-To": capture_id, "Content-Type": content_type}
        return build_record(
            record_type, _record_id(capture_id, record_type), fields, block
        )

    uri_parts = _URI_PARTS.match(uri)
    request_line = f"GET /{uri_parts['path'].removeprefix('/')} HTTP/1.1"
    request = format_message(request_line, [("Host", uri_parts["host"])], b"")
    yield build_companion("request", "application/http; msgtype=request", request)

    fields = {
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, 0)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", page["size"]),
    ]
    response = format_message("HTTP/1.1 200 OK", headers, b"" if original else payload)
    yield build_record(
        "revisit" if original else "response", capture_id, fields, response
    )

    yield build_companion(
        "metadata", _FIELDS_CONTENT_TYPE, format_fields([("page-id", page["page_id"])])
    )


def _format_archive_records(
    file_name: str, rows: Iterator[dict], date: str, min_revisit_bytes: int
) -> Iterator[bytes]:
    """Yield a file's ``warcinfo`` record, followed by the capture records for each row."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
    }
    fields |= {"WARC-Filename": file_name, "Content-Type": _FIELDS_CONTENT_TYPE}
    yield format_record(fields.items(), format_fields([("software", "wickline")]))
    for row in rows:
        page = row["page"]
        yield from _format_capture_records(
            page, 0, row["payload"], row["original"], date
        )
        original = row["original"] or (
            page if page["size"] >= min_revisit_bytes else None
        )
        for copy_index in range(1, row["copies"]):
            yield from _format_capture_records(
                page, copy_index, row["payload"], original, date
            )


def _page_struct(payload: Column) -> Column:
    """Build a struct that identifies a page and sorts by page ID, nulls last."""
    return F.struct(
        F.col("page_id").isNull().alias("unnumbered"),
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.sha1(payload).alias("digest"),
        F.length(payload).alias("size"),
    )


def _find_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with a duplicate payload, its ``copies`` and any ``original`` to revisit."""
    page_counts = materialize(
        pages.groupBy("page").agg(F.count("*").alias("copies")), "page-digests"
    )
    first_pages = (
        page_counts.groupBy(F.col("page.digest").alias("digest"))
        .agg(F.min("page").alias("first"), F.sum("copies").alias("uses"))
        .filter("uses > 1")
    )
    same_payload = F.col("page.digest") == F.col("digest")
    duplicates = shuffle_join(
        page_counts, materialize(first_pages, "first-pages"), same_payload
    )
    is_revisit = (F.col("page") != F.col("first")) & (
        F.col("page.size") >= min_revisit_bytes
    )
    original = F.when(is_revisit, F.col("first")).alias("original")
    return materialize(duplicates.select("page", "copies", original), "shared-payloads")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    gzip_level: int = 6,
) -> None:
    """Write ``pages`` (page_id, url, html) to a new ``folder``, one ``.warc.gz`` file per task.

    The payload is the UTF-8 encoded HTML. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the smallest ID gets the response record and the others get
    revisit records. Request and metadata records reference their capture in ``WARC-Concurrent-To``,
    and the metadata holds the ``page-id``. Each record is a separate gzip member, and record IDs
    are deterministic.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Null IDs
    sort last, with ties broken by URL. Duplicate rows are written as separate captures. Other
    columns are dropped. Empty input produces no archives.
    """
    folder = new_folder(pages.sparkSession, folder)
    date = as_utc(captured_at).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        first_row = next(rows, None)
        if first_row is None:
            return
        file_name = task_file_name("warc.gz")
        with published(f"{folder}/{file_name}") as stream:
            for record in _format_archive_records(
                file_name, chain([first_row], rows), date, min_revisit_bytes
            ):
                stream.write(gzip.compress(record, gzip_level, mtime=0))
            file_size = stream.tell()
        yield pa.RecordBatch.from_pylist([{"file": file_name, "n_bytes": file_size}])

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(_page_struct(payload).alias("page"), payload.alias("payload"))
    duplicates = _find_duplicate_payloads(pages, min_revisit_bytes)
    # With few duplicates, their materialized size lets Spark broadcast them, so unique payloads
    # are not shuffled.
    unique_pages = pages.join(duplicates, "page", "left_anti").withColumn(
        "copies", F.lit(1)
    )
    originals = pages.join(
        duplicates.filter("original IS NULL"), "page"
    ).dropDuplicates(["page"])
    captures = duplicates.filter("original IS NOT NULL")
    for pages_with_payload in (unique_pages, originals):
        captures = captures.unionByName(pages_with_payload, allowMissingColumns=True)
    captures.mapInArrow(write_file, "file string, n_bytes long").write.parquet(
        f"{folder}/manifest"
    )
