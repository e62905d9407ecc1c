"""The operators of this package applied to a folder of tables.

Each function takes a session and the folder, reads whole tables from it and
returns the operator's result for every row, with texts and token ids reduced
to checksums.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.backoff_scores import score_texts
from shelfwise.llm.decontamination import mark_benchmark_passages
from shelfwise.llm.hilbert_shards import assign_shards
from shelfwise.llm.jaccard_join import near_duplicates
from shelfwise.llm.language_id import LanguageModel, fit_languages, identify
from shelfwise.llm.license_scan import find_licenses, notices
from shelfwise.llm.packing import pack
from shelfwise.llm.quality_votes import judge_quality
from shelfwise.llm.substring_dedup import drop_repeated_passages
from shelfwise.llm.token_counts import count_tokens, read_vocabulary
from shelfwise.llm.whitening import fit_whitening, moments, usable, whiten

#: The tokenizer file of the packing run, in the folder that TOKENIZER_DIR names, and the id that ends a document.
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
#: The file whose entries and scores the token counts use as a unigram vocabulary.
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _joined_words(text: str) -> Column:
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words cut from each document because an earlier one holds the same 50-word passage, and a checksum of the rest."""
    cleaned = drop_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(_joined_words("text"), 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document, named by its smallest id."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=4, percent=85).select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    marked = mark_benchmark_passages(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packing_tokenizer() -> str:
    """Content of the packing run's tokenizer file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = pack(_table(spark, data_dir, "documents"), packing_tokenizer(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language_model(docs: DataFrame) -> LanguageModel:
    """A language model learned from the labelled documents that aren't held out for testing it."""
    return fit_languages(docs.where(~held_out()))


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document, and whether the model could have learned from it."""
    docs = _table(spark, data_dir, "documents")
    predicted = identify(docs.select("doc_id", "text"), language_model(docs))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of each document under a unigram vocabulary."""
    return count_tokens(_table(spark, data_dir, "documents"), read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], COUNTING_VOCABULARY)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that tell of poor text, and whether each document is kept."""
    judged = judge_quality(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document; shards have nearly equal bytes."""
    placed = assign_shards(_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices found in the documents."""
    return find_licenses(_table(spark, data_dir, "documents"), notices(spark))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's place along the 32 main components, and how far it lies from the mean.

    Entries are first made whole numbers, in 64ths and shifted by a million, so
    that the distance from the mean (``deviation``, in units of 1 / n) is exact.
    It is null where it is too large for a long. Vectors with an entry too large
    for a whole number of 64 bits are left out.
    """
    whole = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * 64), F.lit(1_000_000).cast("long")))
    vectors = usable(_table(spark, data_dir, "embeddings"), "embedding").select("vec_id", whole.alias("vector")).where(F.forall("vector", F.isnotnull))
    sums = [r.total for r in vectors.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("total")).orderBy("i").collect()]
    model = fit_whitening(vectors, "vector")
    n = model.moments.n
    error = float(np.abs(moments(whiten(vectors, "vector", model), "whitened").covariance - np.eye(len(model.eigenvalues))).max(initial=0.0))

    wide = "decimal(38,0)"
    from_mean = F.zip_with("vector", F.lit(sums or [0]).cast(f"array<{wide}>"), lambda x, total: F.lit(n).cast(wide) * x.cast("decimal(20,0)") - total)
    squares = F.aggregate(from_mean, F.lit(0).cast(wide), lambda total, d: (total + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast(wide))
    placed = whiten(vectors.select("vec_id", "vector", squares.try_cast("long").alias("deviation")), "vector", model)
    each = placed.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    explained = F.get(F.lit(model.explained or [0.0]), F.col("i"))
    return each.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of nine tenths of all, and whether it was kept from the model."""
    docs = _table(spark, data_dir, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = score_texts(docs, ~apart)
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
