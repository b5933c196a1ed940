"""Corpus preprocessing: language filtering, deduplication, decontamination, mixing, tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gondola.llm.decontamination import drop_contaminated
from gondola.llm.jaccard_join import drop_near_duplicates
from gondola.llm.jobs import SOURCE_WEIGHTS, held_out, read_table, store_tokens
from gondola.llm.language import fit_language_model, filter_by_language
from gondola.llm.mixing import round_robin_weights, mix_documents
from gondola.session import resolve_output_dir


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified.

    This includes null texts, texts with no letters, and ties between two languages. The model is
    trained on rows with a `lang` label; if there are none, the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs.filter(~held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest doc_id per cluster.

    Rows with no words or a null doc_id are not clustered and are retained.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are retained. Rows that share a doc_id are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample whole documents to match the target source weights.

    A document appears up to three times with its original doc_id. Null is treated as a separate
    source, and texts with no words are dropped.
    """
    return mix_documents(docs, round_robin_weights(SOURCE_WEIGHTS))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `<out_dir>/tokens` and return each document's location, length and checksum.

    Every row is written, including duplicates. A null or empty text encodes to just the EOS token.
    """
    return store_tokens(docs, out_dir)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, each reading the previous stage's Parquet output.

    Stage outputs and token files are written to `out_dir`, by default a new directory under
    `spark.checkpoint.dir`. Every stage processes full texts and returns empty output for empty
    input. All stages but the last pass extra columns through unchanged.
    """
    base_dir = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"out_dir": base_dir} if stage is write_token_files else {}
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
