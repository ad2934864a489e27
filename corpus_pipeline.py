"""From raw documents to coded training tokens, in five stages.

Each stage takes the documents that the one before it kept.  All but the last
return documents with their columns; the last writes the token files and
lists what they hold.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesward.llm.decontamination import find_benchmark_items
from salesward.llm.graph import settled, small
from salesward.llm.mixing import mix_sources
from salesward.llm.near_copies import near_copies
from salesward.llm.quality import keep_quality, train_quality
from salesward.llm.token_files import read_token_files, token_folder, write_token_files
from salesward.session import checkpoint_dir


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, finds to be of low quality."""
    return keep_quality(docs, train_quality(docs, _read(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = settled(near_copies(docs).where("not kept").select(F.col("doc_id").alias("copy_id")))
    return docs.join(small(copies), F.col("doc_id") == F.col("copy_id"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_benchmark_items(docs, _read(spark, sf_dir, "benchmark"))
    leaks = settled(leaks.select(F.col("doc_id").alias("leak_id")).distinct())
    return docs.join(small(leaks), F.col("doc_id") == F.col("leak_id"), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or skip documents so that sources reach their target weights; rows with a null or repeated id count one by one."""
    numbered = settled(docs.withColumn("mixed_row", F.monotonically_increasing_id()))
    copies = settled(mix_sources(numbered, carried=("mixed_row",)).where("copies > 0").select("mixed_row", "copies"))
    repeated = numbered.join(small(copies), "mixed_row")
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to coded files and list the documents in them."""
    path = token_folder(spark)
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path, with_ids=False)


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared checkpoint folder and read back."""
    docs, folder = _read(spark, sf_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
