"""Read HTTP captures from plain or gzipped WARC files (ISO 28500)."""

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.runtime import register_module_by_value

register_module_by_value(__name__)

_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1024
_GZIP_MAGIC = b"\x1f\x8b"
_CACHE_VALIDATOR_HEADERS = ("etag", "last-modified")
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "profile": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "truncated": pa.bool_(),
        "problem": pa.string(),
    }
)


def read_warc_records(files_df: DataFrame) -> DataFrame:
    """Parse the response and revisit records in ``files_df`` (``file_path``, ``file_body``).

    Each row has ``file_path``, ``record_id``, ``record_type``, ``profile``, ``url``,
    ``captured_at`` and a ``truncated`` flag, plus the HTTP ``status``, ``headers`` (with lowercase
    names) and raw ``payload``. Missing values are null.
    Some crawlers store a revisit's cache validators in the WARC-Etag and WARC-Last-Modified
    fields instead. These are added to ``headers`` unless the HTTP message already has them.

    A corrupt file yields the records before the corruption, then one row with only its path and
    the error in ``problem``. A null or empty file yields no rows. Each file is parsed
    sequentially by a single task.
    """
    contents_df = files_df.select(
        col("file_path").cast("string"), col("file_body").cast("binary")
    )
    records_df = contents_df.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))
    return records_df.withColumn(
        "captured_at", col("captured_at").try_cast("timestamp")
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, body in zip(batch["file_path"].to_pylist(), batch["file_body"]):
            for record in _read_file(body.as_py() or b""):
                rows.append({"file_path": path, **record})
                buffered_bytes += _ROW_BYTES + len(record.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_file(body: bytes) -> Iterator[dict]:
    stream = io.BytesIO(body)
    stream = gzip.GzipFile(fileobj=stream) if body.startswith(_GZIP_MAGIC) else stream
    try:
        for line in filter(bytes.strip, stream):
            if not line.startswith(b"WARC/"):
                raise ValueError("A record does not begin with a WARC version.")
            fields = dict(_read_fields(stream))
            length = int(fields.get("content-length", -1))
            block = _read_block(stream, length)
            if fields.get("warc-type") in ("response", "revisit"):
                yield _parse_capture(fields, io.BytesIO(block))
    except (ValueError, EOFError, OSError, zlib.error) as error:
        yield {"problem": str(error)}


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so an invalid length cannot cause a huge allocation."""
    block = bytearray()
    while len(block) < length and (
        chunk := stream.read(min(length - len(block), _BATCH_BYTES))
    ):
        block += chunk
    if len(block) != length:
        raise ValueError("A record has no length or is cut off.")
    return bytes(block)


def _read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse ``name: value`` headers up to a blank line, unfolding indented continuation lines."""
    fields = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip().lower(), value.strip()))
    return fields


def _parse_capture(fields: dict[str, str], message: BinaryIO) -> dict:
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "profile": fields.get("warc-profile"),
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "captured_at": fields.get("warc-date"),
        "truncated": "warc-truncated" in fields,
    }
    version, status, *_ = *message.readline().split(), b"", b""
    if version.startswith(b"HTTP/") and len(status) == 3 and status.isdigit():
        record["status"], record["headers"] = int(status), _read_fields(message)
        record["payload"] = message.read()
    if record["record_type"] == "revisit":
        http_headers = dict(record.get("headers", ()))
        for name in _CACHE_VALIDATOR_HEADERS:
            if name not in http_headers and (value := fields.get(f"warc-{name}")):
                record.setdefault("headers", []).append((name, value))
    return record
