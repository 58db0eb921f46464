"""Read WARC archives into a DataFrame, reassembling segmented records.

Each archive is parsed once. Unsegmented records are decoded in the task that reads them. Only
segments are shuffled, keyed by origin record id, so a record's segments may span any archives.
"""

import base64
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from facetwise.functions.vectorized import batch_by_size
from facetwise.llm import warc_format as warc
from facetwise.llm.warc_writer import PAGE_ID
from facetwise.sources.readers import require_path
from facetwise.sources.storage import materialize

_HEADER_COLUMNS = {
    "record_id": warc.RECORD_ID,
    "record_type": warc.TYPE,
    "date": warc.DATE,
    "url": warc.TARGET_URI,
    "page_id": PAGE_ID,
    "content_type": warc.CONTENT_TYPE,
    "stated_digest": warc.PAYLOAD_DIGEST,
    "original_id": warc.REFERS_TO,
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "total_length": pa.int64(),
        "block": pa.binary(),
    }
)
# Target size of each Arrow batch returned to Spark, and the estimated header size per row.
_BATCH_BYTES, _HEADER_BYTES = 4 << 20, 500


def _digest_matches(stated_digest: str | None, digest: bytes) -> bool:
    algorithm, _, value = (stated_digest or "").upper().partition(":")
    return algorithm != "SHA1" or value in (
        base64.b32encode(digest).decode(),
        digest.hex().upper(),
    )


def _decode_record(header: dict, block: bytes, keep_payload: bool) -> dict:
    """Decode a complete record into an output row and verify its payload digest."""
    if header["record_type"] == "revisit":
        return header
    try:
        is_http = (header["content_type"] or "").lower().startswith("application/http")
        payload = warc.extract_http_payload(block) if is_http else block
    except warc.FramingError as error:
        return header | {"problem": str(error)}
    digest = hashlib.sha1(payload, usedforsecurity=False).digest()
    return header | {
        "payload": payload if keep_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": digest.hex(),
        "problem": (
            None if _digest_matches(header["stated_digest"], digest) else "wrong digest"
        ),
    }


def _parse_archive(archive: str, content: bytes, keep_payloads: bool) -> Iterator[dict]:
    """Yield a decoded row for each unsegmented record in an archive and a raw row for each segment."""
    try:
        for fields, block in warc.read_records(content):
            header = {"archive": archive} | {
                name: fields.get(field.lower())
                for name, field in _HEADER_COLUMNS.items()
            }
            segment_number = warc.parse_non_negative_int(
                fields.get(warc.SEGMENT_NUMBER.lower())
            )
            origin_id = (
                header["record_id"]
                if segment_number == 1
                else fields.get(warc.SEGMENT_ORIGIN.lower())
            )
            if segment_number and origin_id:
                total_length = warc.parse_non_negative_int(
                    fields.get(warc.TOTAL_LENGTH.lower())
                )
                yield header | {
                    "origin": origin_id,
                    "number": segment_number,
                    "total_length": total_length,
                    "block": block,
                }
            elif segment_number or origin_id or header["record_type"] == "continuation":
                yield header | {"problem": "segment without origin or number"}
            else:
                yield _decode_record(header, block, keep_payloads)
    except warc.FramingError as error:
        yield {"archive": archive, "problem": str(error)}


def _reassemble_segments(segments: list[dict], keep_payload: bool) -> Iterator[dict]:
    """Reassemble a record from its sorted, deduplicated segments, yielding one row per copy of the first segment."""
    header = segments[0]["header"]
    total_length = segments[-1]["total_length"]
    segment_numbers = [segment["number"] for segment in segments]
    block = b"".join(segment["block"] for segment in segments)
    if len(set(segment_numbers)) < len(segment_numbers):
        row = header | {"problem": "conflicting segments"}
    elif segment_numbers[-1] != len(segment_numbers) or total_length is None:
        row = header | {"problem": "missing segment"}
    elif total_length != len(block):
        row = header | {"problem": "wrong total length"}
    else:
        row = _decode_record(header, block, keep_payload)
    for _ in range(segments[0]["copies"]):
        yield row


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Flat-map ``func`` over each row's column values, streaming the output in batches to limit memory use."""

    def estimate_row_bytes(row: dict) -> int:
        return _HEADER_BYTES + len(row.get("payload") or row.get("block") or b"")

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            values for batch in batches for values in zip(*batch.columns, strict=True)
        )
        output_rows = (
            row
            for values in input_rows
            for row in func(*(value.as_py() for value in values))
        )
        for batch_rows in batch_by_size(output_rows, _BATCH_BYTES, estimate_row_bytes):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def read_archives(
    spark: SparkSession, path: str, keep_payloads: bool = True
) -> DataFrame:
    """Read the plain or gzipped archives under ``path``, returning one row per record after segment reassembly.

    Columns: archive; the header fields record_id, record_type, date, url, page_id, content_type,
    stated_digest and original_id (null if absent); the decoded payload (null unless
    ``keep_payloads``), its length payload_bytes and its SHA-1 payload_digest; and ``problem``.

    Corrupt records are never silently dropped. Missing or conflicting segments, a total length
    mismatch, malformed chunks or a digest mismatch are reported in ``problem``, and an archive that
    cannot be fully parsed adds a row with the error. Duplicate records produce duplicate rows, but
    duplicate continuations are deduplicated. Revisits have no payload until ``resolve_revisits``
    is applied. Empty archives and folders produce no rows. Each task holds one archive in memory.
    """
    require_path(spark, path)
    archives_df = spark.read.format("binaryFile").load(path).select("path", "content")
    parsed_df = _flat_map_rows(
        archives_df,
        lambda *file: _parse_archive(*file, keep_payloads),
        pa.unify_schemas([_RECORD_SCHEMA, _SEGMENT_SCHEMA]),
    )
    parsed_df = materialize(parsed_df, "warc-records")
    grouped_segments_df = (
        parsed_df.where(col("origin").isNotNull())
        .groupBy(*_SEGMENT_SCHEMA.names)
        .agg(
            F.min(struct("archive", *_HEADER_COLUMNS)).alias("header"),
            count("*").alias("copies"),
        )
        .groupBy("origin")
        .agg(
            sort_array(
                collect_list(
                    struct("number", "total_length", "block", "header", "copies")
                )
            )
        )
        .drop("origin")
    )
    return (
        parsed_df.where(col("origin").isNull())
        .select(_RECORD_SCHEMA.names)
        .unionByName(
            _flat_map_rows(
                grouped_segments_df.toDF("segments"),
                lambda segments: _reassemble_segments(segments, keep_payloads),
                _RECORD_SCHEMA,
            )
        )
        .withColumn("page_id", col("page_id").try_cast("bigint"))
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join each revisit from ``read_archives`` to its original's payload columns and page_id (as ``refers_to``).

    If the original is missing or corrupt, the revisit is flagged in ``problem`` instead.
    """
    payload_columns = ["payload", "payload_bytes", "payload_digest"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = materialize(
        records_df.where(is_revisit).drop(*payload_columns), "revisits"
    )
    originals_df = (
        records_df.where(~is_revisit & col("problem").isNull())
        .select(
            col("record_id").alias("original_id"),
            col("page_id").alias("refers_to"),
            *payload_columns
        )
        .join(revisits_df.select("original_id").distinct(), "original_id", "left_semi")
        .dropDuplicates(["original_id"])
    )
    resolved_df = revisits_df.join(
        materialize(originals_df, "originals"), "original_id", "left"
    ).withColumn(
        "problem",
        coalesce("problem", when(col("payload_bytes").isNull(), "original not found")),
    )
    return records_df.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )
