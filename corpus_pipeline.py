"""Corpus pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the corpus directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tremorlake.llm import queries
from tremorlake.llm.columns import unique_column_name
from tremorlake.llm.simhash import drop_near_duplicates
from tremorlake.llm.substring_dedup import remove_similar_passages
from tremorlake.llm.tables import read_table, spread
from tremorlake.scratch import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`."""
    return queries.train_production_quality_classifier(spark, sf_dir).keep_good(
        spread(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one row with the smallest ID per near-duplicate group."""
    return drop_near_duplicates(spread(docs), shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages duplicated from earlier documents, dropping fully duplicated documents."""
    struct_col = unique_column_name(docs, "whole")
    deduped_df = remove_similar_passages(
        spread(docs).select("doc_id", "text", struct("*").alias(struct_col))
    )
    is_modified = size("removed") > 0
    original_row = col(struct_col)
    n_chars = when(is_modified, length("kept")).otherwise(original_row["n_chars"])
    updated_row = original_row.withField("text", col("kept")).withField(
        "n_chars", n_chars
    )
    filtered_df = deduped_df.filter(~is_modified | col("kept").rlike(r"\S"))
    return filtered_df.select(updated_row.alias(struct_col)).select(f"{struct_col}.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet per-source targets. Copies keep the original ID."""
    return queries.build_production_mix(spread(docs)).documents


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each chunk a sequence and offset."""
    return queries.pack_production_documents(spread(docs))


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("simhash_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = None
    for _, stage in PIPELINE_STAGES:
        workspace = Workspace(spark)
        docs = workspace.staged(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs
