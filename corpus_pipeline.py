"""Build packed training sequences from raw documents: filter, deduplicate, remove repeated passages, sanitise, pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last preserve
the document columns. To run the pipeline and save the result: `spark-submit corpus_pipeline.py <data_dir> <output_dir>`.
The output directory must not already exist.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from ledgerloom import build_session
from ledgerloom.llm.jaccard import drop_near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import QualityReview
from ledgerloom.llm.queries import WORD_TOKENIZER, build_piece_report, read_table
from ledgerloom.llm.sanitisation import WHOLE_CORPUS_POLICY, sanitise
from ledgerloom.llm.substrings import remove_duplicate_substrings
from ledgerloom.llm.tokenizer import get_tokenizer_path
from ledgerloom.llm.workspace import materialize_for_application, workspace


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except `doc_id` and `text` so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"own_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_document_columns(
    transformed_df: DataFrame, docs: DataFrame, text_changed: Column
) -> DataFrame:
    """Restore the columns aliased by `_alias_passthrough_columns`, recomputing `n_chars` where the text changed."""
    columns = [
        (
            when(text_changed, length("text").cast(field.dataType)).otherwise(col(name))
            if field.name == "n_chars"
            else col(name)
        )
        for field, name in zip(docs.schema, _alias_passthrough_columns(docs).columns)
    ]
    return transformed_df.select(*columns).toDF(*docs.columns)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all those with null, empty or very short text."""
    return QualityReview(docs).kept_documents()


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest-ID document in each group and all rows with a null ID."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings and drop any documents left empty as a result."""
    cleaned_df = remove_duplicate_substrings(_alias_passthrough_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _restore_document_columns(cleaned_df, docs, col("n_removed") > 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and terms that would reveal them. No rows are dropped, and null text stays null."""
    return _restore_document_columns(
        sanitise(_alias_passthrough_columns(docs), WHOLE_CORPUS_POLICY),
        docs,
        size("spans") > 0,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its position and token `ids`."""
    return build_piece_report(
        pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER)), "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_duplicates),
    ("repeated_passages", cut_repeats),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents.parquet` in a folder. Each result is written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as temp_workspace:
        for stage in cleaning_stages:
            docs = temp_workspace.store(stage(spark, docs, sf_dir))
        return materialize_for_application(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
