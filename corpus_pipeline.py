"""Prepare a text corpus for training: filter, remove near copies, mix, encode.

Every stage takes (spark, docs, folder) and works on all documents that the
one before kept. The stages before the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm import jobs
from claimlake.llm.byte_bpe import encode_texts
from claimlake.llm.ngram_join import join_near_duplicates
from claimlake.llm.quality_classifier import classify_quality
from claimlake.llm.quality_rules import judge_by_rules, measure_texts
from claimlake.llm.source_mix import mix_sources
from claimlake.llm.tables import written


def _key(docs: DataFrame) -> Column:
    """The id of each document; where it is missing, one made from text and source."""
    return F.coalesce(docs["doc_id"], F.xxhash64(docs["text"], docs["source"]))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key(docs).alias("doc_id"), "text", "source")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for those whose key is a doc_id of ``dropped``."""
    dropped = written(dropped.select("doc_id").distinct())
    return docs.join(dropped, _key(docs) == dropped["doc_id"], "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects. NULL counts as
    an empty text, which gives no sign of low quality."""
    return _without(docs, classify_quality(_keyed(docs)).where("not good"))


def drop_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the weighted quality rules reject. They keep
    NULL and empty texts, on which no rule votes."""
    return _without(docs, judge_by_rules(written(measure_texts(_keyed(docs)))).where("not good"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep of each class of near copies the document with the smallest id, and
    of repeated rows one."""
    classes = written(join_near_duplicates(_keyed(docs)))
    repeated = written(classes.where("doc_id = class_id and n_links > 0").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    single = docs.join(repeated, _key(docs) == repeated["doc_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(docs, classes.where("doc_id <> class_id").select("doc_id").unionAll(repeated)).unionAll(single)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their targets."""
    keyed = _keyed(docs)
    copies = mix_sources(keyed, jobs.repeating_weights(keyed)).where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    # One row per document, so never broadcast.
    copies = written(copies).hint("merge")
    rows = F.array_repeat(F.struct(*(docs[c] for c in docs.columns)), copies["copies"])
    return docs.join(copies, _key(docs) == copies["doc_id"]).select(F.explode(rows).alias("document")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)).select("doc_id", "ids")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_by_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next begins."""
    docs = jobs.read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
