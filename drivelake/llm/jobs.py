"""Ready-made jobs on text corpora: each takes ``(spark, data_dir)``.

``data_dir`` holds ``documents`` (``doc_id, text, lang, source, n_chars``),
``labels`` (``doc_id, quality, toxic``), ``pages`` (``page_id, url, html``) and
``embeddings`` (``vec_id, embedding, label``) as ``<name>.parquet``.  Vocabulary
files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelake.llm import byte_pairs, packing, vector_search
from drivelake.llm.compression_quality import fit_compression_model, score_quality
from drivelake.llm.divergence import judge_texts
from drivelake.llm.hard_negatives import mine_hard_negatives
from drivelake.llm.language import fit_language_model, identify_language
from drivelake.llm.main_text import extract_main_text
from drivelake.llm.ngram_join import ngram_components
from drivelake.llm.periodic_runs import collapse_runs
from drivelake.llm.sharding import shuffle_to_shards
from drivelake.llm.surrogates import replace_personal_data

SURROGATE_KEY = "drivelake"
GOOD_FROM = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> bytes:
    """Contents of a rank file of ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out() -> Column:
    """Whether a document is kept for evaluation: a quarter of the ids, by their checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fitted_quality_model(spark: SparkSession, data_dir: str):
    """The model of text quality, learned from the labels of documents that are not held out."""
    return fit_compression_model(table(spark, data_dir, "documents"),
                                 table(spark, data_dir, "labels").where(~held_out()))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return replace_personal_data(table(spark, data_dir, "documents"), SURROGATE_KEY)


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of those not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, fitted_quality_model(spark, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def language_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it reads like a language of the corpus."""
    return judge_texts(table(spark, data_dir, "documents"), keep=["doc_id"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; ids as their checksum."""
    return packing.pack_documents(
        table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt out to eight shards of equal row counts, in random order."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return shuffle_to_shards(table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32")), 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out()).select("text", "lang"))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "sure")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return ngram_components(table(spark, data_dir, "documents"), n=4, percent=85).select(
        "doc_id", "n_shingles", "component_id", "n_links")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return byte_pairs.encode_documents(
        table(spark, data_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"),
        keep_ids=False).drop("ids")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return vector_search.top_inner_products(
        table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Ten hard negatives for each of five positives of every hundredth vector."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the most repeated one, and digests."""
    repeats = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    most = F.get(F.array_sort("runs", lambda a, b: F.signum(repeats(a, b)).cast("int")), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs.select("doc_id", "text")).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
