"""Each operator applied to a whole table of the standard data set.

Every function takes the session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (
    bpe,
    language_id,
    lexical_search,
    line_runs,
    mixing,
    near_duplicates,
    page_text,
    quality,
    scoring,
    secret_scan,
    topk,
    url_filter,
)
from rivulet.session import configure


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best inner products of every 20th embedding with all others."""
    vectors = table(spark, sf_dir, "embeddings").select(
        F.col("vec_id").alias("id"), topk.integer_vector(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, vectors.where("id % 20 = 0"), 20)


#: Verdicts on whole domains and, for some, on the pages of a language.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the address of every page."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.match_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.words_taken(table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those
    that the first three rules find."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = secret_scan.findings_by_path(docs, secret_scan.scan_blobs(docs))
    kinds = [r.name for r in secret_scan.RULES[:3]]
    count = lambda kind: F.size(F.filter("findings", lambda f: f["rule"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda f: f["rule"].isin(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(secret_scan.joined_spans(base), 256).alias("base_sha256"),
                        secret_scan.joined_spans(F.col("findings")).alias("spans"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the text they decode to."""
    docs = bpe.encode_documents(table(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer_file())
    return docs.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and the verdicts of two policies on every document."""
    ledger = quality.rule_ledger(table(spark, sf_dir, "documents").select("doc_id", "text"))
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return ledger.select("doc_id", *[f"measures.{m}" for m in shown], (~quality.passes("length-and-repetition")).alias("base_failed"),
                         quality.passes("web-text-1").alias("kept"), "failures")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, at 85 percent."""
    found = near_duplicates.near_duplicates(table(spark, sf_dir, "documents"), 85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = page_text.main_text(table(spark, sf_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def unrepeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without passages that stand in an earlier one."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_runs(docs).withColumn("n_chars", F.length("text").cast("long"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probabilities of every document; a seventh of them is held out from training."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return scoring.score_documents(docs, held_out, tokenizer_file("piece_bpe_32k.model"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    index = lexical_search.build_index(table(spark, sf_dir, "documents"))
    return lexical_search.search(index, table(spark, sf_dir, "benchmark"), 10)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify(docs, held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
