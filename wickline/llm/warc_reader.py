"""Read WARC archives and assemble their records into one nested row per capture.

Records of the same capture reference each other through ``WARC-Concurrent-To``. Crawlers differ in
the direction of the reference and may split a capture across files, so records are matched with
joins rather than by position.
"""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm import warc_format
from wickline.llm.documents import shuffle_join
from wickline.llm.storage import open_file, repartition_by_file
from wickline.runtime import materialize
from wickline.sources.files import literal_path

RECORD_SCHEMA = """
    record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, start_line string, fields map<string,string>,
    payload_bytes long, payload_digest string, payload binary
"""
CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")

_BATCH_BYTES = 8 << 20
_BATCH_RECORDS = 4096


def _record_to_row(
    record: warc_format.Record, fallback_id: str, payloads: bool
) -> dict:
    header = dict(record.fields)
    content_type = header.get("content-type", "").lower()
    start_line = None
    fields = []
    payload = record.block
    if content_type.startswith("application/http"):
        start_line, fields, payload = warc_format.parse_http(record.block)
    elif content_type.startswith("application/warc-fields"):
        fields = warc_format.parse_fields(record.block)
        payload = b""
    record_type = header.get("warc-type", "").lower()
    has_payload = record_type in ("response", "resource") or len(payload) > 0
    return {
        "record_id": header.get("warc-record-id") or fallback_id,
        "record_type": record_type,
        "target_uri": header.get("warc-target-uri", "").strip("<>") or None,
        "date": header.get("warc-date"),
        "concurrent_to": [
            value for name, value in record.fields if name == "warc-concurrent-to"
        ],
        "refers_to": header.get("warc-refers-to"),
        "start_line": start_line,
        "fields": _merge_repeated_fields(fields),
        "payload_bytes": len(payload) if has_payload else None,
        "payload_digest": warc_format.payload_digest(payload) if has_payload else None,
        "payload": payload if has_payload and payloads else None,
    }


def _merge_repeated_fields(fields: warc_format.Fields) -> warc_format.Fields:
    """Merge fields with the same name into one comma-separated value, as in HTTP."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return [(name, ", ".join(values)) for name, values in values_by_name.items()]


def _read_file_batches(
    uri: str, schema: pa.Schema, payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    with open_file(uri) as file:
        try:
            for index, record in enumerate(warc_format.parse_records(file)):
                rows.append(_record_to_row(record, f"<{uri}#{index}>", payloads))
                batch_bytes += len(record.block)
                if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        except (OSError, ValueError) as error:
            raise ValueError(f"cannot read the archive {uri}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Read every ``.warc`` and ``.warc.gz`` file under ``folder`` into one row per record.

    ``fields`` holds the HTTP headers, or the fields of a metadata block. The length and digest
    describe the stored payload, which is only included if ``payloads`` is set. Files are streamed,
    one per task. A corrupt file fails the job with an error naming the file. A record without an
    ID is assigned one based on its file and position.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            yield from _read_file_batches(uri, arrow_schema, payloads)

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    paths = spark.read.load(literal_path(folder), "binaryFile", **options).select(
        "path"
    )
    return repartition_by_file(paths).mapInArrow(read_files, schema)


def _link_companions_to_captures(records: DataFrame) -> DataFrame:
    """Map each request or metadata ``record_id`` to its ``capture_id`` by breadth-first search.

    Links are undirected and may pass through any number of other companion records, e.g. metadata
    that references the request. The nearest capture is chosen, with ties broken by smallest ID.
    """
    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    edges = references.union(references.select("other", "record_id"))

    def propagate_capture_ids(
        sources: DataFrame, remaining_edges: DataFrame
    ) -> DataFrame:
        neighbours = shuffle_join(
            remaining_edges, sources.withColumnRenamed("record_id", "other"), "other"
        )
        return neighbours.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )

    captures = records.filter(F.col("record_type").isin(*CAPTURE_TYPES))
    captures = captures.select("record_id", F.col("record_id").alias("capture_id"))
    assignments = frontier = materialize(
        propagate_capture_ids(captures, edges), "warc-links"
    )
    newly_visited = frontier.union(captures)
    while True:
        edges = shuffle_join(
            edges, newly_visited.select("record_id"), "record_id", "left_anti"
        )
        edges = materialize(edges, "warc-open-links")
        frontier = newly_visited = materialize(
            propagate_capture_ids(frontier, edges), "warc-links"
        )
        if frontier.isEmpty():
            return assignments
        assignments = assignments.union(frontier)


def _filter_by_record_type(records: Column, *record_types: str) -> Column:
    return F.filter(records, lambda record: record["record_type"].isin(*record_types))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of ``read_records`` into one row per capture.

    ``response`` holds the response, revisit or resource record, and ``requests`` and ``metadata``
    hold the records linked to it, sorted by ID. For a revisit, ``refers_to`` is the ``capture_id``
    of the response that contains its payload.

    A request or metadata record with no linked response becomes its own capture, with a null
    ``response``. Records are deduplicated by ID. Other record types, such as ``warcinfo``, are
    dropped. The records are materialized once in the shared folder.
    """
    record_type = F.col("record_type")
    relevant_records = records.filter(
        record_type.isin(*CAPTURE_TYPES, *COMPANION_TYPES)
    )
    records = materialize(relevant_records, "warc-records")
    linked_capture_id = F.when(record_type.isin(*COMPANION_TYPES), F.col("capture_id"))
    record_struct = F.struct(*records.drop("concurrent_to").columns)
    deduplicated = records.dropDuplicates(["record_id"])
    grouped = (
        shuffle_join(
            deduplicated, _link_companions_to_captures(records), "record_id", "left"
        )
        .groupBy(F.coalesce(linked_capture_id, F.col("record_id")).alias("capture_id"))
        .agg(F.collect_list(record_struct).alias("parts"))
    )

    def compare_by_id(left: Column, right: Column) -> Column:
        return F.when(left["record_id"] < right["record_id"], -1).otherwise(1)

    parts = F.col("parts")
    response = F.get(_filter_by_record_type(parts, *CAPTURE_TYPES), 0)
    primary_record = F.coalesce(response, parts[0])
    return grouped.withColumn("parts", F.array_sort(parts, compare_by_id)).select(
        "capture_id",
        primary_record["target_uri"].alias("target_uri"),
        primary_record["date"].try_cast("timestamp").alias("captured_at"),
        response["refers_to"].alias("refers_to"),
        _filter_by_record_type(parts, "request").alias("requests"),
        response.alias("response"),
        _filter_by_record_type(parts, "metadata").alias("metadata"),
    )


def extract_pages(captures: DataFrame) -> DataFrame:
    """Flatten each capture with a response into one row, resolving revisits to their payloads.

    The columns are page_id (from the metadata field ``page-id``), payload_bytes, payload_digest,
    payload, record_type, refers_to (the original's page_id) and url. The payload columns are null
    for a revisit whose original is not in ``captures``.
    """
    page_ids = F.transform("metadata", lambda record: record["fields"]["page-id"])
    payload_cols = ("payload_bytes", "payload_digest", "payload")
    pages = captures.filter(F.col("response").isNotNull()).select(
        "capture_id",
        "refers_to",
        F.get(F.array_compact(page_ids), 0).try_cast("long").alias("page_id"),
        F.col("target_uri").alias("url"),
        *(
            F.col("response")[name].alias(name)
            for name in ("record_type", *payload_cols)
        ),
    )
    pages = materialize(pages, "warc-pages")
    is_revisit = F.col("record_type") == "revisit"
    non_revisits = pages.filter(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    originals = non_revisits.selectExpr(
        "capture_id AS original", "page_id AS refers_to", *payload_cols
    )
    revisits = (
        pages.filter(is_revisit)
        .withColumnRenamed("refers_to", "original")
        .drop(*payload_cols)
    )
    columns = ["page_id", *payload_cols, "record_type", "refers_to", "url"]
    return non_revisits.select(columns).union(
        revisits.join(originals, "original", "left").select(columns)
    )
