"""The text operators as named queries over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesward.llm.decontamination import find_benchmark_items
from salesward.llm.embedding_copies import near_embeddings
from salesward.llm.language_model import score_texts
from salesward.llm.licenses import find_licenses
from salesward.llm.mixing import mix_sources
from salesward.llm.near_copies import near_copies
from salesward.llm.packing import pack_documents
from salesward.llm.personal_data import find_personal_data, span_list
from salesward.llm.quality import score_quality, train_quality
from salesward.llm.token_counts import count_tokens
from salesward.llm.token_files import read_token_files, token_folder, write_token_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 4,096."""
    return count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def coded_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to coded files and list the documents read back from them."""
    path = token_folder(spark)
    write_token_files(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return read_token_files(spark, path, with_ids=False)


def near_embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return near_embeddings(_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels, chosen by a checksum of the id, is held out of training."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_quality(documents, _table(spark, folder, "labels"), usable=~held_out)
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 % or more."""
    return near_copies(_table(spark, folder, "documents"), threshold=0.85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under n-gram counts of six sevenths of them, chosen by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the common kinds, a checksum of their places, and all spans."""
    common = ("email", "ip", "card", "phone")
    found = find_personal_data(_table(spark, folder, "documents"))
    of_kinds = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in common]
    return found.select("doc_id", *counts, F.sha2(span_list(of_kinds(*common)).cast("binary"), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = find_licenses(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of its source at the target weight."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
