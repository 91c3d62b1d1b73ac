"""Queries that run each operator on its table in a corpus directory, with production settings.

Each query takes `(spark, data_dir)` and returns a report with one row per document, page, chunk
or hit. The underlying operators take DataFrames, and also return texts, spans and files.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tremorlake.llm import (
    embedding_dedup,
    impact_search,
    mixing,
    packing,
    revisits,
    simhash,
    substring_dedup,
    suffix_dedup,
    tokens,
    warc_files,
)
from tremorlake.llm.columns import text_bytes
from tremorlake.llm.learning import in_fold
from tremorlake.llm.quality import QualityClassifier
from tremorlake.llm.repeats import removed_symbol_count
from tremorlake.llm.tables import read_documents, read_table, spread
from tremorlake.llm.toxicity import ToxicityClassifier
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.scratch import new_scratch_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Labels in these folds are held out from training so they can be used to evaluate the classifiers.
QUALITY_TEST_FOLD = {"folds": 3, "fold": 1}
TOXICITY_TEST_FOLD = {"folds": 4, "fold": 2}


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def warc_revisits(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, and report the stored records."""
    output_dir = archive_dir or new_scratch_path(spark, "archives")
    responses = revisits.to_response_records(
        spread(read_table(spark, data_dir, "pages"))
    )
    warc_files.write_archives(revisits.deduplicate(responses), output_dir)
    resolved = revisits.resolve_revisits(warc_files.read_archives(spark, output_dir))
    digest = col("payload_sha256").alias("payload_digest")
    return resolved.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte count and a digest of the remaining text.

    Duplicates are substrings of at least 50 bytes that also occur in an earlier document.
    """
    return suffix_dedup.remove_repeated_strings(read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(text_bytes()).cast("long").alias("n_bytes"),
        removed_symbol_count().alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is at least 0.5."""
    score = train_production_quality_classifier(spark, data_dir).score()
    return _predict_held_out(
        read_documents(spark, data_dir), in_fold(**QUALITY_TEST_FOLD), score, 0.5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it is at least 0.3."""
    held_out = in_fold(**TOXICITY_TEST_FOLD)
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    score = ToxicityClassifier.from_labels(
        docs.filter(~held_out), labels.filter(~held_out)
    ).score()
    return _predict_held_out(spread(docs), held_out, score, 0.3)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    chunks = _tokenize_production_documents(read_documents(spark, data_dir))
    return packing.pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each vector with an id divisible by 50."""
    vectors = impact_search.quantise_embeddings(
        read_table(spark, data_dir, "embeddings")
    )
    return impact_search.ImpactIndex.build(vectors).search(
        vectors.filter("vec_id % 50 = 0"), k=5
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count, cluster and keep flag at a cosine threshold of 0.95."""
    return embedding_dedup.cluster_by_cosine_similarity(
        read_table(spark, data_dir, "embeddings")
    )


def similar_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near duplicates of earlier passages removed, and removal counts."""
    return substring_dedup.remove_similar_passages(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        removed_symbol_count().alias("n_removed_words"),
        size("removed").cast("long").alias("n_spans"),
        col("kept").alias("text"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mix = build_production_mix(read_documents(spark, data_dir))
    sources = mix.sources.select(array("source").alias("pool"), "source_size", "target")
    enriched = mix.choices.join(broadcast_if_small(sources), "pool")
    return enriched.select("doc_id", "size", "source_size", "target", "taken")


def train_production_quality_classifier(
    spark: SparkSession, data_dir: str
) -> QualityClassifier:
    """Train the quality classifier on the labels in `data_dir`, excluding the test fold."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return QualityClassifier.fit(docs, labels.filter(~in_fold(**QUALITY_TEST_FOLD)))


def build_production_mix(docs: DataFrame) -> mixing.MixResult:
    """Sample 150% of the words in at most two epochs, cycling weights 5, 2 and 1 over the sources."""
    return mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5, max_epochs=2)


def pack_production_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk of `docs` with its `ids`, checksum and position in 4096-token sequences.

    The vocabulary is read from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable.
    """
    return packing.pack_with_ids(
        _tokenize_production_documents(docs, tokenizer_dir), SEQUENCE_TOKENS
    )


def _tokenize_production_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokens.tokenize_into_chunks(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
