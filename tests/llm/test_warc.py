"""Tests for WARC round trips, format compliance and streaming I/O. All pages are synthetic test data."""

import gzip
import hashlib
import io
import random
import tracemalloc
from itertools import chain, repeat

import pytest

from tests.llm.corpus import TABLES, generate_prose, add_conflicting_columns
from tests.support import create_df
from tonevol.llm import warc
from tonevol.llm.warc_format import (
    MAX_HEADER_BYTES,
    CorruptArchiveError,
    read_chunks,
    write_record,
)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def head(content_length, extra_headers=""):
    fields = f"WARC-Type: resource\r\nWARC-Record-ID: <a>\r\n{extra_headers}content-length: {content_length}\r\n"
    return f"WARC/1.0\r\n{fields}\r\n".encode()


def test_payloads_round_trip_in_chunks(spark, tmp_path):
    large_html = "é\r\n\r\nWARC/1.1 " * 3_000
    small_html = "x" * 99
    archive_dir = str(tmp_path / "my archives")
    rows = [
        (5, "a://b/c d\r\nWARC-Type: x", large_html),
        (3, None, large_html),
        (3, None, large_html),
        (None, "a://e", large_html),
    ]
    rows += [(6, "a://f", small_html), (7, "a://f", small_html), (8, "", None)]
    pages_df = add_conflicting_columns(create_df(spark, rows, TABLES["pages"]))
    assert (
        sum(
            row.records
            for row in warc.write_archives(
                pages_df, archive_dir, chunk_bytes=1_001
            ).collect()
        )
        == 6
    )

    chunks_df = warc.read_archives(spark, archive_dir, chunk_bytes=4_096)
    payload = large_html.encode()
    index = warc.build_record_index(chunks_df).orderBy("page_id").collect()
    assert [row[:5] for row in index] == [
        (None, len(payload), sha256(payload), "revisit", 3),
        (3, len(payload), sha256(payload), "response", None),
        (5, len(payload), sha256(payload), "revisit", 3),
        (6, 99, sha256(small_html.encode()), "response", None),
        (7, 99, sha256(small_html.encode()), "response", None),
        (8, 0, sha256(b""), "response", None),
    ]
    assert [row.url for row in index[1:3]] == [
        "about:blank",
        "a://b/c%20d%0D%0AWARC-Type:%20x",
    ]
    record_chunks = (
        chunks_df.filter(chunks_df.record_id == index[1].record_id)
        .orderBy("chunk_no")
        .collect()
    )
    assert b"".join(row.data for row in record_chunks) == payload
    assert max(len(row.data) for row in record_chunks) == 4_096
    assert all(
        row.digest_so_far == sha256(payload[: row.bytes_so_far])
        for row in record_chunks
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)

    warc.write_chunk_table(chunks_df, str(tmp_path / "repacked"))
    repacked_df = warc.read_archives(
        spark, str(tmp_path / "repacked"), chunk_bytes=4_096
    )
    assert sorted(repacked_df.collect()) == sorted(chunks_df.collect())


@pytest.mark.parametrize("screened", [warc.MAX_SCREENED_PAYLOADS, 3])
def test_records_match_reference_and_revisits_omit_payloads(
    spark, tmp_path, monkeypatch, screened
):
    rng = random.Random(2)
    captured_dfs = []
    original_store = warc._store
    monkeypatch.setattr(warc, "MAX_SCREENED_PAYLOADS", screened)
    monkeypatch.setattr(
        warc,
        "_store",
        lambda *args: captured_dfs.append(args[1]) or original_store(*args),
    )
    bodies = [generate_prose(rng, rng.randint(1, 4)) for _ in range(60)]
    rows = [(number, f"a://b/{number}", rng.choice(bodies)) for number in range(300)]
    first_id_by_payload, expected = {}, []
    for page_id, _, html in rows:
        payload = html.encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), sha256(payload), *type_and_ref))
    warc.write_archives(create_df(spark, rows[::-1], TABLES["pages"]), str(tmp_path))
    records_df = warc.build_record_index(warc.read_archives(spark, str(tmp_path)))
    assert sorted(row[:5] for row in records_df.collect()) == expected
    num_responses = sum(record_type == "response" for *_, record_type, _ in expected)
    assert (
        captured_dfs[0].count() == num_responses
        if screened > 3
        else num_responses < captured_dfs[0].count() < len(rows)
    )


def test_record_layout_conforms_to_warc_spec(spark, tmp_path):
    warc.write_archives(
        create_df(spark, [(1, "a://b", "é")], TABLES["pages"]),
        str(tmp_path),
        "2025-01-02T03:04:05Z",
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    header, _, body = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n\xc3\xa9"
    assert (version, body, fields["Content-Length"]) == (
        "WARC/1.1",
        block + b"\r\n\r\n",
        str(len(block)),
    )
    assert (fields["WARC-Date"], fields["WARC-Target-URI"]) == (
        "2025-01-02T03:04:05Z",
        "a://b",
    )
    assert fields["WARC-Payload-Digest"] == f"sha256:{sha256('é'.encode())}"


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk = b"0123456789abcdef" * 4_096
    num_chunks = 1_000
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as archive:
        write_record(
            archive, chain([head(len(chunk) * num_chunks)], repeat(chunk, num_chunks))
        )
    with open(tmp_path / "huge.warc.gz", "rb") as archive:
        bytes_read = sum(
            len(row["data"]) for row in read_chunks(archive, warc.CHUNK_BYTES)
        )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == len(chunk) * num_chunks > 30 * peak_memory


def test_reads_uncompressed_third_party_archives():
    rows = list(
        read_chunks(
            io.BytesIO((head(3, "Note: two\r\n lines\r\n") + b"abc\r\n\r\n") * 2), 10
        )
    )
    assert [
        (row["data"], row["headers"]["note"], row["http_head"]) for row in rows
    ] == [(b"abc", "two lines", None)] * 2


# These archives are corrupted on purpose.
@pytest.mark.parametrize(
    "archive",
    [
        b"<html>",
        head(9) + b"abc",
        head(2) + b"abc\r\n\r\n",
        head(1, f"WARC-Payload-Digest: sha256:{'0' * 64}\r\n") + b"a\r\n\r\n",
    ],
)
def test_corrupt_archive_raises_error(archive):
    with pytest.raises(CorruptArchiveError):
        list(read_chunks(io.BytesIO(archive), 10))


def test_oversized_http_headers_raise_error():
    # The headers exceed MAX_HEADER_BYTES on purpose.
    block = b"HTTP/1.1 200 OK\r\nNote: " + b"x" * MAX_HEADER_BYTES + b"\r\n\r\nbody"
    archive = (
        head(len(block), "Content-Type: application/http\r\n") + block + b"\r\n\r\n"
    )
    with pytest.raises(CorruptArchiveError, match="headers"):
        list(read_chunks(io.BytesIO(archive), 1_000))
