"""The operators of this package applied to the tables stored under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    alignment,
    fingerprints,
    jaccard,
    languages,
    lexical,
    mixing,
    packing,
    quality,
    repeats,
    search,
    url_rules,
    warc,
    wrappers,
)
from orderlake.llm.storage import stored
from orderlake.session import new_workspace

SITE_RULES = [
    url_rules.site_rule("block", "net", "/"),
    url_rules.site_rule("allow", "example.net", "/en/"),
    url_rules.site_rule("block", "example.com", "/de/"),
    url_rules.site_rule("allow", "org", "/fr/"),
]
UNWANTED_HOST_WORDS = ["spam", "casino", "porn", "malware", "phishing", "warez"]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, repeating."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    placed = mixing.streams(docs, mixing.word_count(F.col("text")))
    plan = stored(mixing.targets(mixing.cyclic_weights(mixing.source_sizes(placed))), "mix-plan")
    return mixing.words_taken(placed, plan)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and how alike they and neighbours are."""
    return fingerprints.compare_with_edits(spark.read.parquet(f"{folder}/documents.parquet"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the others."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    rules = SITE_RULES + [url_rules.host_word_rule("block", w) for w in UNWANTED_HOST_WORDS]
    return url_rules.judge(pages.select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.learn(docs.where(~held_out))
    return (languages.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
            .select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives written for it."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = new_workspace(spark, "warc")
    index = stored(warc.write_archives(pages, archives), "warc-index")
    return warc.read_records(index, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of word 5-grams and the first document of its group of near copies."""
    return jaccard.similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in token sequences of at most 2048."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest inner products for every hundredth vector."""
    vectors = stored(search.whole_numbers(spark.read.parquet(f"{folder}/embeddings.parquet")), "vectors")
    return search.search(vectors, vectors.where("vec_id % 100 = 0"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; ``keep`` if good is likelier than not.

    Without labels the grades are null and nothing is kept.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = quality.learn(docs, labels.select("doc_id", rating.alias("grade")), levels=3)
    return quality.grade(docs, model).select(
        "doc_id", "expected_grade", (1 - F.get("tail", F.lit(0))).alias("p_toxic"), F.get("tail", F.lit(1)).alias("p_good"),
        F.coalesce(F.get("tail", F.lit(1)) >= 0.5, F.lit(False)).alias("keep"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the words of every benchmark item."""
    return lexical.search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how common their links are."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return alignment.link_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                                 os.path.join(tokenizers, "piece_bpe_32k.model"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, notices, adverts and markup."""
    return wrappers.extract(spark.read.parquet(f"{folder}/pages.parquet"))
