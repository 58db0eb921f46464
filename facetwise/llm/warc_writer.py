"""Write web pages as WARC archives, deduplicating identical payloads."""

import base64
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    md5,
    sha1,
    struct,
    to_json,
    when,
)

from facetwise.llm import warc_format as warc
from facetwise.llm.texts import apply_per_row, to_utf8_bytes
from facetwise.sources import storage

# Custom header field; the WARC standard allows extension fields.
PAGE_ID = "WARC-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_GZIP_WBITS = 31


@dataclass(frozen=True)
class ArchiveLayout:
    """Size limits and compression settings for the archives.

    A block longer than ``segment_bytes`` is split into continuation records, and a new archive is
    started after ``archive_records`` records. Together they bound the archive size a reader must hold
    in memory. Payloads below ``min_revisit_bytes`` are cheaper to duplicate than to reference.
    """

    segment_bytes: int = 16 << 10
    archive_records: int = 8192
    chunk_bytes: int = 4 << 10
    min_revisit_bytes: int = 1000
    compression_level: int = 1

    def __post_init__(self):
        if not 0 < self.segment_bytes <= 8 << 20:
            raise ValueError("segment_bytes must be from 1 to 8 MiB")


def _record_id(page_key: str, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_key}/{segment_number}').urn}>"


def _build_records(
    page: dict, original_key: str | None, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    """Yield a page's revisit record, or its response record followed by any continuations."""
    common_fields = {
        warc.DATE: date,
        warc.TARGET_URI: (
            None if page["url"] is None else quote(page["url"], _URL_SAFE_CHARS)
        ),
    }
    fields = {
        warc.TYPE: "revisit" if original_key else "response",
        warc.RECORD_ID: _record_id(page["name"]),
        **common_fields,
        PAGE_ID: page["id"],
        warc.PAYLOAD_DIGEST: f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        warc.CONTENT_TYPE: "application/http; msgtype=response",
    }
    if original_key:
        revisit_fields = {
            warc.PROFILE: _IDENTICAL_PAYLOAD_PROFILE,
            warc.REFERS_TO: _record_id(original_key),
        }
        yield warc.record(fields | revisit_fields, warc.build_response_header())
        return

    block = warc.build_response_header() + warc.chunked(
        page["payload"], layout.chunk_bytes
    )
    segment_bytes = layout.segment_bytes
    yield warc.record(
        fields | {warc.SEGMENT_NUMBER: 1 if len(block) > segment_bytes else None},
        block[:segment_bytes],
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            warc.TYPE: "continuation",
            warc.RECORD_ID: _record_id(page["name"], segment_number),
            **common_fields,
            warc.SEGMENT_ORIGIN: fields[warc.RECORD_ID],
            warc.SEGMENT_NUMBER: segment_number,
            warc.TOTAL_LENGTH: (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield warc.record(continuation_fields, block[start : start + segment_bytes])


def _encode_gzip_line(record: bytes, level: int) -> bytes:
    """Compress a record as a gzip member, omitting the last byte, which Spark's text writer adds as the line separator.

    That byte is the most significant byte of the uncompressed length, so it is 0 below 16 MiB.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    if member[-1]:
        return member + zlib.compress(b"", level, _GZIP_WBITS)[:-1]
    return member[:-1]


def write_archives(
    pages_df: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to ``*.warc.gz`` files in a new ``folder``, gzipping each record separately.

    Identical payloads of at least ``layout.min_revisit_bytes`` are deduplicated: the row with the
    largest id becomes the response and the others become revisits. Spark commits the files, so a
    failed task leaves no partial output.

    Null HTML is written as an empty payload, and long payloads are segmented. A null URL or id is
    omitted from the header, null ids rank lowest, and invalid URL characters are percent-encoded.
    Rows that tie for the largest id are all responses, and duplicate rows produce duplicate
    records. An empty DataFrame produces a folder with no records. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    keyed_df = (
        pages_df.select(
            col(id_column).cast("bigint").alias("id"),
            col(url_column).cast("binary").alias("url"),
            to_utf8_bytes(html_column).alias("payload"),
        )
        .withColumn("digest", sha1("payload"))
        .withColumn("name", md5(to_json(struct("id", "url", "digest"))))
    )
    originals_df = (
        keyed_df.filter(length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(struct("id", "name")).alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )

    def encode_page(page: dict, original_key: str | None) -> list[bytes]:
        return [
            _encode_gzip_line(record, layout.compression_level)
            for record in _build_records(page, original_key, date, layout)
        ]

    revisit_target = when(
        ~col("id").eqNullSafe(col("original.id")), col("original.name")
    )
    with storage.Workspace(spark, "warc"):
        (
            keyed_df.join(
                storage.materialize(originals_df, "originals"), "digest", "left"
            )
            .select(
                explode(
                    apply_per_row(
                        encode_page,
                        "array<binary>",
                        struct(*keyed_df.columns),
                        revisit_target,
                    )
                ).alias("line")
            )
            .select(col("line").cast("string"))
            .write.option("maxRecordsPerFile", layout.archive_records)
            .text(folder, compression="none", lineSep="\0")
        )
    for file in storage.list_files(spark, f"{folder}/part-*.txt"):
        storage.rename(spark, file.path, f"{file.path.removesuffix('.txt')}.warc.gz")
