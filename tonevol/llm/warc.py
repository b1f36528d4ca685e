"""Write web pages to WARC archives and read archives back, through a table of payload chunks.

Payloads are split into rows of ``record_id``, ``chunk_no`` and ``data``. Writers and readers buffer
one batch of rows at a time rather than a whole record, so a payload may be larger than their memory.
Executors access the archives through Arrow's file systems: a shared mount, HDFS or an object store.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tonevol.llm.batches import each, encode_utf8
from tonevol.llm.partitioning import salted_join, saved
from tonevol.llm.warc_format import read_chunks, write_record
from tonevol.sources.storage import Location

CHUNK_BYTES = 64 * 1024
BATCH_BYTES = 8 * 1024 * 1024
BATCH_ROWS = 2_000
# Below this payload size a revisit record would save no space.
MIN_REVISIT_BYTES = 100
# Maximum number of digests, at about 200 bytes each, broadcast to drop revisit payloads map-side.
MAX_SCREENED_PAYLOADS = 200_000
VERSION = "WARC/1.1"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

_ARCHIVES_SCHEMA = "archive string, records long"
_CHUNKS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
    }
)


def _with_record_id(pages: DataFrame) -> DataFrame:
    """Assign each page a deterministic name-based UUID, so that task retries write the same records."""
    payload = encode_utf8(F.col("html"))
    page_hash = F.md5(F.to_json(F.struct("page_id", "url", F.xxhash64(payload))))
    uuid = F.regexp_replace(
        page_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    target_uri = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for char in " \t\r\n":
        target_uri = F.replace(target_uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return pages.select(
        uuid.alias("record_id"),
        F.col("page_id").cast("long"),
        target_uri.alias("target"),
        payload.alias("payload"),
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("payload"), F.lit(1)), F.lit(chunk_bytes)
    )
    exploded = records.select(
        "record_id", "payload", F.posexplode(starts).alias("chunk_no", "start")
    )
    return exploded.select(
        "record_id",
        "chunk_no",
        F.substring("payload", "start", chunk_bytes).alias("data"),
    )


def _drop_largest_revisits(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Drop revisits of the payloads with the most duplicate bytes, without shuffling payloads.

    The writers skip the payloads of any remaining revisits.
    """
    top_duplicates = (
        metadata.where(F.isnotnull("refers_to"))
        .groupBy("digest", "refers_to")
        .agg(F.sum("bytes").alias("waste"))
        .orderBy(F.desc("waste"), "digest")
        .limit(MAX_SCREENED_PAYLOADS)
    )
    is_revisit = (F.sha2("payload", 256) == F.col("digest")) & (
        F.col("record_id") != F.col("refers_to")
    )
    return records.join(F.broadcast(top_duplicates), is_revisit, "anti")


def _with_revisit_references(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return record metadata without payloads, with ``refers_to`` set to each revisit's original record."""
    payload_stats = {
        "bytes": F.length("payload").cast("long"),
        "digest": F.sha2("payload", 256),
    }
    metadata = saved(records.withColumns(payload_stats).drop("payload"))
    original_id = F.min_by(
        "record_id", F.struct(F.isnull("page_id"), "page_id", "record_id")
    )
    originals = (
        metadata.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original_id.alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = salted_join(metadata, originals, "digest", "record_id", "left")
    return joined.withColumn("refers_to", F.nullif("refers_to", "record_id"))


def _head(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting fields whose value is null."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _heads(records: DataFrame, captured_at: str) -> DataFrame:
    """Serialize each record's WARC and HTTP headers into a ``data`` column."""
    is_revisit = F.isnotnull("refers_to")
    http_header = _head(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("bytes"),
        },
    )
    warc_header = _head(
        VERSION,
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.lit(captured_at),
            "WARC-Target-URI": F.col("target"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.col("refers_to"),
            PAGE_ID_FIELD: F.col("page_id"),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("bytes")),
        },
    )
    data = F.concat(warc_header, http_header).cast("binary").alias("data")
    return records.select("record_id", data, is_revisit.alias("skip_payload"))


def _serialize_record(rows: Iterator[tuple]) -> Iterator[bytes]:
    """Yield a record's headers and, unless it is a revisit, its deduplicated payload chunks."""
    for _, chunk_rows in groupby(rows, itemgetter(1)):
        _, _, data, skip_payload = next(chunk_rows)
        yield data
        if skip_payload:
            return


def _write_archive(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's sorted chunks to a hidden temporary file, and rename it once complete."""
    rows = (row for batch in batches for row in zip(*map(each, batch.columns)))
    if (first_row := next(rows, None)) is None:
        return
    task, (fs, path) = TaskContext.get(), FileSystem.from_uri(folder)
    filename = f"part-{task.partitionId():05d}.warc.gz"
    record_count = 0
    temp_path = f"{path}/_{filename}.{task.taskAttemptId()}"
    fs.create_dir(path)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as archive:
        for _, record_rows in groupby(chain([first_row], rows), itemgetter(0)):
            write_record(archive, _serialize_record(record_rows))
            record_count += 1
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {"archive": [f"{folder}/{filename}"], "records": [record_count]}
    )


def _store(heads: DataFrame, chunks: DataFrame, folder: str) -> DataFrame:
    """Co-locate each record's headers and chunks with one shuffle, and stream them into archives."""
    location = Location(chunks.sparkSession, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    combined = heads.withColumn("chunk_no", F.lit(-1)).unionByName(
        chunks, allowMissingColumns=True
    )
    partitioned = combined.select(
        "record_id", "chunk_no", "data", "skip_payload"
    ).repartition("record_id")
    sorted_chunks = partitioned.sortWithinPartitions("record_id", "chunk_no")
    manifest = saved(
        sorted_chunks.mapInArrow(
            partial(_write_archive, location.uri), _ARCHIVES_SCHEMA
        )
    )
    (location / "_SUCCESS").touch()
    return manifest


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write pages to a new or empty folder, and return each ``archive`` with its ``records`` count.

    The payload is ``html`` in UTF-8. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ``page_id`` becomes a response record and the others
    become revisit records that refer to it.

    A null ``html`` is treated as empty and a null ``url`` as ``about:blank``; whitespace in a URL is
    percent-encoded. Null ids sort last among duplicates. Rows with the same id, URL and payload
    produce one record. Other columns are ignored, and empty input produces a folder without archives.
    """
    records = _with_record_id(pages)
    metadata = _with_revisit_references(records, min_revisit_bytes)
    chunks = _split_into_chunks(_drop_largest_revisits(records, metadata), chunk_bytes)
    return _store(_heads(metadata, captured_at), chunks, folder)


def write_chunk_table(chunks: DataFrame, folder: str) -> DataFrame:
    """Write a chunk table from ``read_archives`` to archives, to filter or repack payloads of any size."""
    fields = F.transform(
        F.map_entries("headers"),
        lambda entry: F.concat_ws(": ", entry.key, entry.value),
    )
    warc_header = F.concat_ws("\r\n", F.lit(VERSION), fields, F.lit("\r\n")).cast(
        "binary"
    )
    header = F.concat(warc_header, F.coalesce("http_head", F.lit(b"")))
    headers = chunks.where(F.isnotnull("headers")).select(
        "record_id", header.alias("data")
    )
    # Revisits read from an archive already have no payload, so there is nothing to skip.
    payloads = chunks.select("record_id", "chunk_no", "data")
    return _store(headers.withColumn("skip_payload", F.lit(False)), payloads, folder)


def _read_archives(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in each(batch[0])):
        fs, path = FileSystem.from_uri(uri)
        chunks, buffered_bytes = [], 0
        with fs.open_input_stream(path, compression=None) as archive:
            for chunk in read_chunks(archive, chunk_bytes):
                chunks.append(chunk)
                buffered_bytes += len(chunk["data"])
                if buffered_bytes >= BATCH_BYTES or len(chunks) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(chunks, _CHUNKS_SCHEMA)
                    chunks, buffered_bytes = [], 0
        if chunks:
            yield pa.RecordBatch.from_pylist(chunks, _CHUNKS_SCHEMA)


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into a chunk table.

    Besides ``record_id``, ``chunk_no`` and ``data``, each row has the cumulative payload length and
    SHA-256: ``bytes_so_far`` and ``digest_so_far``. A record's last row also has its WARC
    ``headers``, keyed by lowercase name, and its ``http_head``. A corrupt archive fails the job.
    """
    archives = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    uris = archives.select("_metadata.file_path")
    return uris.mapInArrow(
        partial(_read_archives, chunk_bytes), from_arrow_schema(_CHUNKS_SCHEMA)
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record of a chunk table, with the size and digest of its full payload.

    A revisit inherits both from its original record, whose page id is in ``refers_to``. All three
    are null if the original is not in the table.
    """
    headers = F.col("headers")
    payload_stats = F.struct(
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
    )
    records = saved(
        chunks.where(headers.isNotNull()).select(
            "record_id",
            headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-type"].alias("record_type"),
            F.when(headers["warc-type"] == "revisit", headers["warc-refers-to"]).alias(
                "original"
            ),
            payload_stats.alias("own"),
        )
    )
    originals = records.select("record_id", "page_id", "own").toDF(
        "original", "refers_to", "borrowed"
    )
    resolved = salted_join(
        records, originals.distinct(), "original", "record_id", "left"
    )
    resolved_stats = F.when(
        F.col("record_type") == "revisit", F.col("borrowed")
    ).otherwise(F.col("own"))
    return resolved.withColumn("payload", resolved_stats).select(
        "page_id", "payload.*", "record_type", "refers_to", "record_id", "url"
    )
