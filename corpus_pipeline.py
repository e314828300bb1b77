"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus table directory.
All stages except the last preserve their input columns, regardless of name. Every stage handles
nulls, duplicate rows and empty input, as documented by its operator.

Usage: `python corpus_pipeline.py <folder> <output>`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from tallymart import build_session
from tallymart.llm.corpus import read_table
from tallymart.llm.decontamination import drop_contaminated
from tallymart.llm.line_dedup import remove_common_lines
from tallymart.llm.near_duplicates import drop_near_duplicates
from tallymart.llm.packing import pack_documents
from tallymart.llm.quality import assess_quality
from tallymart.llm.staging import stage
from tallymart.storage.tables import scratch_scope


def keep_sound_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty documents."""
    return assess_quality(_with_row_struct(docs)).where("kept").select("row.*")


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and recompute `n_chars`, keeping all rows."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        remove_common_lines(_with_row_struct(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase an item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return segments with token ids and checksums."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_sound_text),
    ("line_dedup", strip_common_lines),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a folder of tables and write the packed segments to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "folder", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.folder).write.parquet(args.output)


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest all columns in `row` so operators cannot overwrite them."""
    input_cols = [name for name in ("doc_id", "text", "lang") if name in docs.columns]
    return docs.select(*input_cols, struct("*").alias("row"))


if __name__ == "__main__":
    main()
