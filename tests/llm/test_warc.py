"""Tests for WARC round trips and for reading adversarial or corrupt archives."""

from __future__ import annotations

import gzip
from base64 import b32encode
from datetime import datetime, timezone
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from skylattice.llm import queries
from skylattice.llm.warc_reader import read_warc
from skylattice.llm.warc_writer import write_warc
from tests.llm.samples import SCHEMAS, build_edge_case_tables, with_clashes
from tests.support import assert_same_rows, frame, collect_rows


def record(block: bytes, claimed: int | None = None) -> bytes:
    length = len(block) if claimed is None else claimed
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\ncontent-length: {length}\r\n"
    return header.encode() + b"\r\n" + block + b"\r\n\r\n"


# Synthetic payloads with embedded WARC data: runs of complete records, a record that ends exactly
# where its enclosing record does, one with an oversized Content-Length, and bare magic bytes.
DECOYS = [
    record(b"inner") * 12,
    record(b"rejoins the true chain")[:-4],
    record(b"", claimed=10**9),
    b"WARC/1.1\r\n" * 30,
    gzip.compress(record(b"zipped inside")) * 5,
    b"",
]


def test_round_trip_query_returns_metadata_for_every_page(spark, odd_corpus_dir):
    expected, page_id_by_payload = [], {}
    for page_id, _, html in sorted(
        build_edge_case_tables()["pages"], key=lambda page: -(page[0] or 0)
    ):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", page_id_by_payload[payload])
            if payload in page_id_by_payload
            else ("response", None)
        )
        page_id_by_payload.setdefault(payload, page_id)
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_same_rows(
        collect_rows(queries.warc_round_trip(spark, odd_corpus_dir)), expected
    )


def test_deduplicates_hot_payload_but_not_small_payloads(spark, as_if_large, tmp_path):
    hot_payload = DECOYS[0].decode() + "é"
    pages = [(n, f"http://example.com/{n}", hot_payload) for n in range(30)]
    pages += [(30, "a\r\nWARC-Type: forged", "tiny"), (None, None, "tiny")]
    pages_df = with_clashes(frame(spark, pages, SCHEMAS["pages"]))
    output_dir = str(tmp_path / "new archives %20")
    write_warc(
        pages_df, output_dir, 5, captured=datetime(2024, 1, 2, tzinfo=timezone.utc)
    )
    records = read_warc(spark, output_dir, range_bytes=300).collect()
    [response] = [row for row in records if row.payload == hot_payload.encode()]
    header_names = "warc-page-id", "warc-target-uri", "warc-type", "warc-refers-to"
    response_id = response.fields["warc-record-id"]
    assert_same_rows(
        [(*map(row.fields.get, header_names), bytes(row.payload)) for row in records],
        [
            (str(n), f"http://example.com/{n}", "revisit", response_id, b"")
            for n in range(29)
        ]
        + [
            ("29", "http://example.com/29", "response", None, hot_payload.encode()),
            ("30", "a%0D%0AWARC-Type: forged", "response", None, b"tiny"),
            (None, "about:blank", "response", None, b"tiny"),
        ],
    )
    assert len({row.fields["warc-record-id"] for row in records}) == len(pages)
    assert response.fields["warc-date"] == "2024-01-02T00:00:00Z"
    assert response.http_head.startswith(b"HTTP/1.1 200 OK\r\n")


@pytest.mark.parametrize("range_bytes", [37, 2**20])
def test_embedded_records_are_read_as_payload(spark, tmp_path, range_bytes):
    blocks = DECOYS * 3
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    gzip_members = [gzip.compress(record(block), compresslevel=0) for block in blocks]
    (tmp_path / "zipped.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "empty.warc").touch()
    records = sorted(read_warc(spark, str(tmp_path), range_bytes).collect())
    assert [row.payload for row in records] == blocks * 2
    assert {row.fields["note"] for row in records} == {"one two"}


@pytest.mark.parametrize(
    ("damaged", "whole"),
    [
        (record(b"first") + record(DECOYS[0])[:-40], [b"first"]),
        (b"not an archive at all", []),
    ],
    ids=["cut off", "foreign"],
)
def test_corrupt_record_raises_if_strict_and_otherwise_skips_rest_of_file(
    spark, tmp_path, damaged, whole
):
    (tmp_path / "damaged.warc").write_bytes(damaged)
    assert [
        row.payload for row in read_warc(spark, str(tmp_path), strict=False).collect()
    ] == whole
    with pytest.raises(PythonException, match="no whole WARC record"):
        read_warc(spark, str(tmp_path)).collect()
