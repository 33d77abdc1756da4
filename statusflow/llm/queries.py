"""The corpus operators applied to stored tables, with production parameters.

Each function takes a session and the folder of the tables and returns a
DataFrame.  Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, work_path
from . import byte_bpe, html_text, language, packing, phrases, pii, quality, simhash, token_counts, url_filter, vector_search, warc, whitening

URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
UNWANTED_SITES = ("adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{table_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, by a hash of the id, is held out from training."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "text", "lang")
    remainder = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4, F.lit(0))
    docs = docs.withColumn("held_out", remainder == 2)
    model = language.fit(docs.filter("not held_out"))
    return language.predict_languages(docs.drop("lang"), model)


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.rate_documents(_table(spark, table_dir, "documents"))


def encoding_digests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as digests."""
    return byte_bpe.encoding_digests(_table(spark, table_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def near_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.group_near_duplicates(_table(spark, table_dir, "documents"))


def personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.report_spans(_table(spark, table_dir, "documents"))


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(_table(spark, table_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def token_counts_per_document(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokens and bytes of every document."""
    return token_counts.count_tokens(_table(spark, table_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_table(spark, table_dir, "pages"), URL_RULES, UNWANTED_SITES)


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 highest inner products, over components in steps of 1/64, for every 20th vector id."""
    rows = _table(spark, table_dir, "embeddings").select("vec_id", vector_search.quantize(F.col("embedding"), 64).alias("vector"))
    return vector_search.top_matches(rows.filter("vec_id % 20 = 0"), rows)


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, table_dir, "pages")
    return html_text.extract_texts(pages, html_text.fit(pages))


def collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in the documents."""
    return phrases.mine_phrases(_table(spark, table_dir, "documents"))


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """All pages, written to WARC archives in the shared folder and read back from there."""
    pages = _table(spark, table_dir, "pages")
    archives = warc.write_archives(pages, work_path(spark, "archives"))
    page_id, refers_to = (F.col(c).cast(pages.schema["page_id"].dataType) for c in ("page", "refers_to"))
    return warc.read_archives(archives).select(
        page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to")
    )


def whitened_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding.

    ``deviation`` is null where the exact value does not fit a long.
    """
    whitened = whitening.whiten(_table(spark, table_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
