"""Tests for the queries' hash and checksum columns, using small source tables."""

import hashlib
import zlib

import pytest

from tallymart.llm import queries
from tests.llm.texts import documents
from tests.support import make_df, sorted_rows

# The token is a dummy value, not a real credential.
TEXTS = [None, "é token=" + "ab12" * 6, "<" + "é" * 101 + ">"]


def sha256(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()


@pytest.fixture
def folder(spark, tmp_path) -> str:
    documents(spark, enumerate(TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pages_df = make_df(
        spark, [(1, None, "<p>é &amp;")], "page_id long, url string, html string"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    return str(tmp_path)


def test_page_texts(spark, folder):
    assert sorted_rows(queries.page_texts(spark, folder)) == [(1, None, "é &", 3)]


def test_repeated_passages(spark, folder):
    assert sorted_rows(queries.repeated_passages(spark, folder)) == [
        (0, 0, 0, 0, sha256("")),
        (1, 33, 0, 0, sha256(TEXTS[1])),
        (2, 204, 202, 1, sha256("<>")),
    ]


def test_secret_findings(spark, folder):
    spans = "assign:8:32,hex:8:32"
    assert sorted_rows(queries.secret_findings(spark, folder))[:2] == [
        (0, 0, 0, 0, sha256(""), ""),
        (1, 1, 0, 1, sha256(spans), spans),
    ]


def test_shard_manifest(spark, folder):
    rows = sorted_rows(
        queries.shard_manifest(spark, folder).drop("shard", "virtual_slot")
    )
    encoded = enumerate((text or "").encode() for text in TEXTS)
    assert rows == [
        (n, len(data) + 1, zlib.crc32(data), "bytes", 0, None) for n, data in encoded
    ]


def test_packed_pieces(spark, folder):
    eos_only_piece = sorted_rows(queries.packed_pieces(spark, folder))[0]
    assert eos_only_piece[:5] == (0, 0, 1, zlib.crc32(b"\2\0\0\0"), 1)
