"""Jobs that each apply one corpus operator to a full table in a data directory."""

from __future__ import annotations

import logging
import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from gondola.llm.decontamination import flag_contaminated
from gondola.llm.jaccard_join import jaccard_join
from gondola.llm.language import fit_language_model, identify_languages
from gondola.llm.main_text import extract_main_text
from gondola.llm.mixing import round_robin_weights, plan_mix
from gondola.llm.neighbours import build_index, search
from gondola.llm.secret_scan import (
    PATTERN_KINDS,
    corpus_samples,
    find_secrets,
    fit_randomness,
)
from gondola.llm.token_files import read_tokens, write_tokens
from gondola.llm.toxicity import fit_toxicity, score_toxicity
from gondola.llm.urls import classify_urls, create_rule_table
from gondola.operators.joins import broadcast_if_small
from gondola.session import resolve_output_dir

log = logging.getLogger(__name__)

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
QUERY_STRIDE = 20
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the 25% of documents that are held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids as ORC files and return a summary of their contents."""
    return store_tokens(read_table(spark, data_dir, "documents"), out_dir)


def store_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `<out_dir>/tokens` and read back each document's start offset, length and CRC-32.

    The checksum covers the ids as little-endian 32-bit integers. `tokenizer_dir` defaults to the
    environment variable TOKENIZER_DIR.
    """
    path = f"{resolve_output_dir(docs.sparkSession, out_dir)}/tokens"
    log.info("writing token files to %s", path)
    write_tokens(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )

    @arrow_udf("long")
    def compute_checksums(ids: pa.Array) -> pa.Array:
        flat_ids = ids.values.to_numpy()
        spans = pairwise(ids.offsets.to_pylist())
        checksums = [
            zlib.crc32(flat_ids[start:stop].astype("<u4")) for start, stop in spans
        ]
        return pa.array(checksums, pa.int64())

    stored_tokens = read_tokens(docs.sparkSession, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", compute_checksums("ids").alias("ids_crc32")
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents in which 10 of 13 consecutive words match a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=3, similarity=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    mix = plan_mix(
        read_table(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to templates learned from rule matches."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts, a digest of those spans and all spans as text."""
    docs = read_table(spark, data_dir, "documents")
    scanned = find_secrets(docs, fit_randomness(corpus_samples(docs)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_STRIDE == 0), k=20
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and toxic spans with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity(
        docs.join(broadcast_if_small(labels, labels.count()), "doc_id")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", predicted, "spans"
    )
