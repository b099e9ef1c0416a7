"""The corpus operators applied to stored tables.

Each function takes a session and a folder holding ``documents`` and ``pages``
as Parquet, and returns a result for every row of the table it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.llm import quality_classifier
from claimlake.llm.byte_bpe import encode_texts
from claimlake.llm.fingerprints import as_text, fingerprint, likeness, pair_with_next
from claimlake.llm.html_text import extract_main_text
from claimlake.llm.license_scan import scan_licenses
from claimlake.llm.ngram_join import join_near_duplicates
from claimlake.llm.packing import pack_documents
from claimlake.llm.quality_rules import judge_by_rules, measure_texts
from claimlake.llm.source_divergence import source_divergence
from claimlake.llm.source_mix import mix_sources
from claimlake.llm.tables import shared_path, written
from claimlake.llm.token_alignment import align_texts, score_links
from claimlake.llm.url_reputation import filter_urls, url_host
from claimlake.llm.warc import read_archive, write_archive

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Two vocabularies to align, the first also for packing.
BYTE_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: The id that ends a packed document.
END_ID = 1

#: Listed hosts and paths, with their verdicts.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document whose five-word shingles
    match another's at a similarity of 0.8 or more."""
    return join_near_duplicates(read(spark, folder, "documents"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited text: its last third is
    replaced by the start of the next document, by descending doc_id."""
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = pair_with_next(docs.withColumn("print", fingerprint(F.col("text"))), ["text", "print"])
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    edited = both.withColumn("n_chars", n.cast("long")).withColumn(
        "text", F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut)))
    edited = edited.select("doc_id", "n_chars", F.sha2("text", 256).alias("edited_sha256"), "print", "next_print", fingerprint(F.col("text")).alias("edited"))
    return edited.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
                         likeness(F.col("print"), F.col("edited")).alias("near_edited"), likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and of the bytes they decode to."""
    encoded = encode_texts(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL, by rules and by the host's reputation.

    A page counts as bad for its host if more than a tenth of its words carry
    doubled signs, as in shouted or garbled text.
    """
    pages = read(spark, folder, "pages")
    words, marks = F.regexp_count("html", F.lit(r"[^\x20\x09-\x0D]+")), F.regexp_count("html", F.lit(r"([!?#$%*])\1+"))
    return filter_urls(pages, pages.select(url_host(F.col("url")).alias("host"), (marks * 10 > words).alias("bad")), URL_RULES)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether it fails the base rule (under 50
    words, or over half of them repeated), and whether it is kept."""
    judged = judge_by_rules(written(measure_texts(read(spark, folder, "documents"))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & F.col("good")).alias("kept"), "p_good")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(read(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def repeating_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 and again for the sources in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, (3.0, 1.0, 2.0))), (place - 1) % 3).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times all documents takes from each."""
    docs = read(spark, folder, "documents")
    return mix_sources(docs, repeating_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that each document names."""
    return scan_licenses(read(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    index = write_archive(read(spark, folder, "pages"), shared_path(spark, "warc"))
    page = lambda c: F.regexp_extract(c, "^urn:page:(.+)$", 1).try_cast("long")
    return read_archive(index).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the trained scorer."""
    return quality_classifier.classify_quality(read(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up, and how common their links are."""
    tokens = os.environ["TOKENIZER_DIR"]
    aligned = align_texts(read(spark, folder, "documents"), os.path.join(tokens, BYTE_FILE), os.path.join(tokens, PIECE_FILE))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return score_links(written(aligned.withColumn("groups_sha256", digest).drop("groups"))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark them."""
    return source_divergence(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2,048 tokens."""
    packed = pack_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE), END_ID)
    return packed.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"), F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
