"""Test token files against the reference tokenizer, and verify ORC data skipping."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from gondola.llm import jobs, tokenizing
from gondola.llm.token_files import OrcLayout, lookup_tokens, read_tokens, write_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    texts_frame,
    with_conflicting_columns,
)


def tokenizer_file(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 30_000)
    parts = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\x00",
        "'s",
    ]
    parts += [
        "'",
        "the",
        "Word",
        "ü",
        "語",
        "😀",
        "12",
        ".",
        ",",
        "<",
        "<|endoftext|>",
        "—",
    ]
    rng = random.Random(7)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = tokenizing.CachingEncoder(tokenizer.to_str())
    for batch_size in (1, 2, 500, 500, 500, 500, 500):
        texts = ["x", None] + [
            "".join(rng.choices(parts, k=n % 15)) for n in range(batch_size)
        ]
        actual = encoder.encode(pa.array(texts)[1:], 0).to_pylist()
        assert actual == [reference_token_ids(tokenizer, text) for text in texts[1:]]


def test_edge_case_rows_round_trip_in_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        *((n, random_text(n, n)) for n in range(10, 60)),
    ]
    rows += [rows[-1], (None, "last")]
    docs = texts_frame(spark, random.Random(8).sample(rows, len(rows)))
    report = jobs.store_tokens(
        with_conflicting_columns(docs, "ids", "shard", "start"), str(tmp_path)
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected_ids = [reference_token_ids(tokenizer, text) for _, text in rows]
    starts = np.cumsum([0, *map(len, expected_ids)])
    assert sorted(map(tuple, report.collect()), key=lambda row: row[1]) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), start, token_ids in zip(rows, starts, expected_ids)
    ]
    stored = read_tokens(spark, f"{tmp_path}/tokens").sort("start")
    assert [row.ids for row in stored.collect()] == expected_ids


def test_stripes_indexes_and_bloom_filters_enable_data_skipping(spark, tmp_path):
    docs = spark.range(40_000).selectExpr(
        "2 * id as doc_id", "sha2(string(id), 256) as text"
    )
    layout = OrcLayout(stripe_bytes=64 * 1024, bloom_false_positives=1e-6)
    write_tokens(docs, f"{tmp_path}/tokens", tokenizer_file(), layout=layout)
    assert all(orc.ORCFile(path).nstripes > 1 for path in tmp_path.glob("tokens/*.orc"))

    def count_matched_and_scanned_rows(doc_id):
        lookup_df = lookup_tokens(spark, f"{tmp_path}/tokens", [doc_id])
        num_matched = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return num_matched, scan.metrics().apply("numOutputRows").value()

    num_matched, num_scanned = count_matched_and_scanned_rows(30_500)
    assert num_matched == 1 and num_scanned <= layout.index_rows
    assert count_matched_and_scanned_rows(30_501) == (0, 0)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.store_tokens(texts_frame(spark, []), str(tmp_path)).count() == 0
