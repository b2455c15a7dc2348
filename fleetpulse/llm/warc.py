"""Read and write web pages as Zstandard WARC archives (`.warc.zst`), one archive per task."""

import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    substring_index,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetpulse.filesystem import Folder, UniqueFolder
from fleetpulse.llm.tables import salted_left_join, broadcast_or_salted_join, written
from fleetpulse.llm.warc_format import compress_archive, format_record, parse_archive

SUFFIX = ".warc.zst"
SUBFOLDER = "archives"
ID_HEADER = "WARC-Page-ID"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

# A read task emits its buffered records as a batch when they reach either limit.
BATCH_BYTES = 1 << 23
BATCH_RECORDS = 4096

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))


def _target_uri(url: bytes | None) -> str:
    return quote(url, safe=URL_SAFE_CHARS) if url else "about:blank"


def _record_id(page: dict, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr((page['id'], page['url'], digest))).urn}>"


def _build_page_record(row: dict, date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    digest = row["digest"]
    is_revisit = original not in (None, page)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        headers[ID_HEADER] = quote(str(page["id"]))
    if is_revisit:
        headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, digest)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(headers, http.encode() + (b"" if is_revisit else payload))


def _with_original_capture(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add `original`, the first page with the same payload, for duplicate payloads of at least `min_bytes`."""
    per_payload = captures.where(length("payload") >= min_bytes).groupBy("digest")
    per_payload = per_payload.agg(
        F.min("page").alias("original"), count("*").alias("copies")
    )
    originals = written(per_payload.where("copies > 1").drop("copies"))
    return broadcast_or_salted_join(captures, originals, "digest", spread_by="page")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 3,
) -> int:
    """Write one record per row to `folder/archives`, which must not exist yet, and return the archive count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls last,
    ties broken by URL) becomes the response, and the others become revisits without a payload. Duplicate rows
    produce duplicate records. Null HTML becomes an empty payload, a null id omits the id header, and a null
    URL becomes `about:blank`. Bytes not allowed in a header, including invalid UTF-8, are percent-encoded.
    Other columns are ignored, and empty input produces no archives.

    Each task renames its temporary file on completion, so retries leave no duplicates. Archives are staged in
    a hidden folder and published with a single rename, so a failed write can be rerun and is never read.
    Pages are shuffled only if there are too many duplicate payloads to broadcast, in which case a salted join
    spreads the copies of each payload across all tasks.
    """
    if Folder(pages.sparkSession, folder).exists(SUBFOLDER):
        raise FileExistsError(f"{folder} already holds archives")
    staging_folder = UniqueFolder(pages.sparkSession, folder, "_unfinished-")
    staging_path = staging_folder.qualified
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(row, date)
            for batch in batches
            for row in batch.to_pylist()
        )
        if first_record := next(records, None):
            fs, root = _resolve_filesystem(staging_path)
            temp_path = f"{root}/_draft-{uuid4().hex}"
            name = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
            fs.create_dir(root)
            with fs.open_output_stream(temp_path, buffer_size=BATCH_BYTES) as archive:
                for frame in compress_archive(chain([first_record], records), level):
                    archive.write(frame)
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"name": [name]})

    page_id = col(id_col)
    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    url = col(url_col).cast("binary")
    page = struct(
        page_id.isNull().alias("anonymous"), page_id.alias("id"), url.alias("url")
    )
    captures = pages.select(
        page.alias("page"), payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    n_archives = (
        _with_original_capture(captures, min_revisit_bytes)
        .mapInArrow(write_partition, "name string")
        .count()
    )
    staging_folder.publish_as(SUBFOLDER)
    return n_archives


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse (archive, content) rows into record batches. If content is null, stream the archive from its path."""
    for archive, content in chain.from_iterable(
        zip(batch["archive"].to_pylist(), batch["content"]) for batch in batches
    ):
        if content.is_valid:
            stream = io.BytesIO(content.as_py())
        else:
            fs, path = _resolve_filesystem(unquote(archive))
            stream = io.BufferedReader(fs.open_input_file(path), BATCH_BYTES)
        with stream:
            records, buffered_bytes = [], 0
            for record in parse_archive(stream):
                records.append({"archive": archive, **record})
                buffered_bytes += len(record.get("payload", b""))
                if buffered_bytes >= BATCH_BYTES or len(records) == BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, stream_threshold_bytes: int = 1 << 26
) -> DataFrame:
    """Read the archives under `path`, one row per record: archive, offset, headers, http_headers, payload, error.

    Header names are lower-cased. A record with a bad checksum, header, length or digest produces a row with
    only its location and an `error`, and reading continues. A truncated archive ends with such a row.

    Spark loads archives of up to `stream_threshold_bytes` from any filesystem it supports. Larger ones are
    streamed frame by frame through Arrow, so memory usage depends on record size rather than archive size.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    files = files.withColumnRenamed("path", "archive")
    is_small = col("length") <= stream_threshold_bytes
    small = files.where(is_small).select("archive", "content")
    large = files.where(~is_small).select("archive")
    return small.unionByName(large, allowMissingColumns=True).mapInArrow(
        _read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per WARC record.

    Columns: page_id, url, record_type, payload_bytes, payload_digest, refers_to, archive, offset, error.

    Each revisit is joined to the response it refers to: `refers_to` is that response's page id and
    `payload_bytes` is its payload size. Both are null if the response is not in `records`. Ids are strings.
    """
    headers = col("headers")
    index = written(
        records.select(
            url_decode(headers[ID_HEADER.lower()]).alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-type"].alias("record_type"),
            length("payload").cast("long").alias("payload_bytes"),
            substring_index(headers["warc-payload-digest"], ":", -1).alias(
                "payload_digest"
            ),
            headers["warc-record-id"].alias("record_id"),
            headers["warc-refers-to"].alias("target"),
            struct("archive", "offset").alias("place"),
            "error",
        )
    )
    responses = index.where("record_type = 'response'").groupBy(
        col("record_id").alias("target")
    )
    responses = responses.agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = salted_left_join(
        index.where(is_revisit).drop("payload_bytes"),
        responses,
        "target",
        spread_by="place",
    )
    resolved = revisits.unionByName(index.where(~is_revisit), allowMissingColumns=True)
    columns = (
        "page_id",
        "url",
        "record_type",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "place.*",
        "error",
    )
    return resolved.select(*columns)
