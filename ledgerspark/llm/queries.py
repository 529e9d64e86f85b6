"""The corpus operators with production parameters, each over its whole table.

Every function takes the session and the folder with the tables. Tokenizer files are
read from `tokenizers`, by default the folder named by the variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import collocations, decontamination, main_text, manifest, mixing, near_duplicates, nearest_vectors, personal_data, quality
from ledgerspark.llm import token_counts, token_files, toxicity
from ledgerspark.session import work_dir

END_ID = 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the sure spans and all spans."""
    return personal_data.personal_data(table(spark, root, "documents"))


def top_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten closest vectors to every hundredth one, by integer inner product."""
    return nearest_vectors.nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return main_text.main_text(table(spark, root, "pages"))


def count_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the 32k piece model."""
    return token_counts.token_counts(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def grade_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    return toxicity.toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def mix_to_targets(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixing.mix_sources(table(spark, root, "documents"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.benchmark_overlap(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.drop("spans")


def encode_corpus(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's ids, written to token files and read back."""
    return encoded(table(spark, root, "documents"), tokenizers).drop("ids")


def encoded(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """`documents` as read back from new token files under the shared checkpoint folder."""
    path = work_dir(documents.sparkSession, "token-files")
    token_files.write_token_files(documents, tokenizer_file("byte_bpe_50k.json", tokenizers), END_ID, path)
    return token_files.read_token_files(documents.sparkSession, path)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the labels, by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return quality.quality_scores(table(spark, root, "documents"), table(spark, root, "labels"), held_out)


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle leaf and proof of every document, and an audit that lower-cases a fifth of the texts.

    The audited row is folded up to a root again, so verified tells whether the audit's
    text still is the one in the manifest.
    """
    documents = table(spark, root, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    audited = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, manifest.digest_of(*others, lowered))
    leaves = documents.select("doc_id", "source", manifest.digest_of(*others, F.col("text")).alias("leaf"), audited.alias("audited"))
    found = manifest.manifest(leaves, ["doc_id"]).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        manifest.folded(F.coalesce("audited", "leaf"), F.col("proof")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The two thousand strongest phrases of each language."""
    return collocations.collocations(table(spark, root, "documents"))
