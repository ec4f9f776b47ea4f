"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import (
    chat, decontamination, fim, language, line_dedup, merkle, packing, quality, secrets, shards, simhash, spotsigs, toxicity,
)
from marketmart.llm.common import held_out, stored, table


def vocabulary(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without boilerplate lines that many sources share."""
    return line_dedup.remove_shared_lines(table(spark, source_dir, "documents"))


def rendered_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete conversations as training text, without logged snapshots of them."""
    return chat.render(chat.collapse_snapshots(table(spark, source_dir, "conversations")))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontamination.find_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of at most 1024 tokens."""
    pieces = packing.token_pieces(table(spark, source_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return packing.pack(stored(pieces, "pieces"))


def quality_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's importance for text like that labelled good, and whether it is in the sample."""
    good = table(spark, source_dir, "labels").filter((F.col("quality") == 1) & ~held_out(F.col("doc_id")))
    return quality.resample(table(spark, source_dir, "documents"), good)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    found = simhash.near_duplicate_groups(table(spark, source_dir, "documents"), shingle_words=3, bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_with_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets found in every document, by kind and place."""
    found = secrets.find_secrets(table(spark, source_dir, "documents"), vocabulary("word_bpe_49k.json"))
    columns = ("doc_id", "n_assign", "n_access", "n_hex", F.sha2("pattern_spans", 256).alias("base_sha256"), "spans", "n_guess", "guess_cost")
    return found.select(*columns)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, predicted from its text."""
    documents = table(spark, source_dir, "documents")
    model = language.fit_languages(documents, ~held_out(F.col("doc_id")), vocabulary("piece_bpe_32k.model"))
    found = language.identify_language(documents, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, documents: DataFrame, source_dir: str) -> toxicity.ToxicityModel:
    """A model learned from the labelled rows of ``documents`` that aren't held out."""
    return toxicity.fit_toxicity(documents, table(spark, source_dir, "labels"), ~held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity score and class."""
    documents = table(spark, source_dir, "documents")
    found = toxicity.score_toxicity(documents, toxicity_model(spark, documents, source_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted, "toxic_windows", "words")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's signature set beside that of an edited form and of the next document."""
    found = spotsigs.compare_with_next(table(spark, source_dir, "documents"))
    return found.withColumn("edited_text", F.sha2("edited_text", 256)).withColumnRenamed("edited_text", "edited_sha256")


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and place in it, for eight shards of nearly equal size in bytes."""
    documents = table(spark, source_dir, "documents")
    sized = documents.select("doc_id", shards.text_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = shards.balanced_shards(sized, 8, F.col("size"), [F.col("doc_id"), F.col("text_crc32")])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's proof in the manifest, and whether it still holds for a copy of the document.

    In the copy, half of the documents lack their line breaks, as careless processing leaves them.
    """
    documents = table(spark, source_dir, "documents")
    careless = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copy = F.when(careless, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = documents.select("doc_id", "source", merkle.row_digest(*others, F.col("text")).alias("hash"), merkle.row_digest(*others, copy).alias("copy_hash"))
    found = merkle.build_manifest(rows, group=F.col("source"), order=F.col("doc_id"), leaf=F.col("hash"))
    found = found.withColumn("folded_root", merkle.fold(F.col("copy_hash"), F.col("path")))
    proof = F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256")
    return found.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def fill_in_middle_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, by its hash and that of the text rebuilt from it."""
    found = fim.fill_in_middle(table(spark, source_dir, "documents"))
    restored = F.sha2(fim.restore(F.col("example"), F.col("form")), 256).alias("restored_sha256")
    columns = ("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars")
    return found.select(*columns, F.sha2("example", 256).alias("output_sha256"), restored)
