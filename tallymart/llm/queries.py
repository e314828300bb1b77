"""Queries that run each operator on a folder of corpus tables and report counts and digests.

Digests make it cheap to compare two runs over a large corpus. Call the operators directly to get
the full texts.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    isnotnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tallymart.llm.chat_format import FORMATTED_SCHEMA, ChatTemplate, format_chats
from tallymart.llm.chat_layouts import as_records, to_turns
from tallymart.llm.corpus import map_rows, or_empty, read_table
from tallymart.llm.decontamination import flag_contaminated
from tallymart.llm.html_extraction import extract_main_text
from tallymart.llm.line_dedup import remove_common_lines
from tallymart.llm.near_duplicates import jaccard_join
from tallymart.llm.packing import pack_documents
from tallymart.llm.quality import assess_quality
from tallymart.llm.secret_scan import find_secrets
from tallymart.llm.sharding import record_size, write_shards
from tallymart.llm.staging import staged
from tallymart.llm.substring_dedup import remove_repeated_substrings
from tallymart.storage.tables import new_scratch_folder

CHAT_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of linked documents."""
    return jaccard_join(_read_documents(spark, folder)).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return counts and a digest of each remaining text."""
    n_bytes = octet_length(or_empty()).cast("long")
    return remove_repeated_substrings(_read_documents(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain an item from the `benchmark` table and report the best match."""
    benchmark = read_table(spark, folder, "benchmark")
    return flag_contaminated(_read_documents(spark, folder), benchmark).drop("text")


def shard_manifest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write 16 byte-balanced shards and return a manifest. `slot` is the position in a shard."""
    return write_shards(
        _read_documents(spark, folder), output or new_scratch_folder(spark)
    ).select(
        "doc_id",
        record_size().alias("size"),
        crc32(or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document piece in the packed training sequences."""
    return pack_documents(_read_documents(spark, folder)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_id",
    )


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines found in 10+ documents; return counts and a digest of each remaining text."""
    return remove_common_lines(_read_documents(spark, folder)).select(
        "doc_id",
        col("n_lines").cast("long"),
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def quality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    return assess_quality(_read_documents(spark, folder, "lang")).drop("text", "lang")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations in any supported layout, parse them back and hash the result.

    Each digest is computed over a conversation in order. Most conversations are hashed in the task
    that formatted them. Only those that span several tasks are reshuffled, so that their parts
    stream through a single task.
    """
    template = ChatTemplate()
    rows = _format_and_digest(to_turns(as_records(conversations)), template)
    parts = rows.where("spread").repartition("conv_id")
    parts = parts.sortWithinPartitions("conv_id", "section", "part")
    spread_digests = map_rows(
        parts, partial(_digest_round_trip, template=template), CHAT_DIGESTS_SCHEMA
    )
    return (
        rows.where(isnotnull("n_turns"))
        .select(spread_digests.columns)
        .union(spread_digests)
    )


@staged
def _format_and_digest(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return formatted parts for multi-task (`spread`) conversations and digests for the rest."""

    def process_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for is_spread, parts in groupby(rows, itemgetter("spread")):
            yield from parts if is_spread else _digest_round_trip(parts, template)

    return map_rows(
        format_chats(turns, template),
        process_partition,
        f"{CHAT_DIGESTS_SCHEMA}, {FORMATTED_SCHEMA}",
    )


def _digest_round_trip(rows: Iterable[dict], template: ChatTemplate) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict(conv_id=conv_id, n_turns=0, loss_chars=0, formatted_chars=0)
        for part in parts:
            counts["formatted_chars"] += len(part["text"])
            for role, text in template.parse(part["text"]):
                counts["n_turns"] += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in part["loss_spans"]:
                loss_text = template.unescape(part["text"][span["start"] : span["end"]])
                counts["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield counts | dict(
            turns_sha256=turns_hash.hexdigest(), loss_sha256=loss_hash.hexdigest()
        )


def _read_documents(spark: SparkSession, folder: str, *optional_cols: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    return docs.select(
        "doc_id", "text", *[name for name in optional_cols if name in docs.columns]
    )
