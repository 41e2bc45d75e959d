"""Test BPE round trips and parity with the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbside.llm import bpe
from curbside.llm.queries import TOKENIZER_FILE, default_codec, token_round_trip
from tests.llm.made_up import EDGE_CASE_TEXTS, column

TEXT_FRAGMENTS = [
    *" \n\t\xa0\x85\x1c\u3000'1a!é€あ",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
    "aaa",
    "====",
]


@pytest.fixture(scope="module")
def codec(spark):
    return default_codec(spark)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def assert_same_ids(codec, library, texts):
    ids = codec.encode(pa.array(["cut off", *texts], pa.string()).slice(1))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=1, max_size=10))
def test_encodes_arbitrary_unicode(codec, library, texts):
    assert_same_ids(codec, library, texts)


def test_encodes_whitespace_special_tokens_merge_ties_and_long_words(codec, library):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)
    ]
    texts += [
        "".join(rng.choices("etaoin", k=size)) for size in (1, 2, 3, 6, 7, 14, 15, 4094)
    ]
    assert_same_ids(codec, library, texts + EDGE_CASE_TEXTS[1:])


def test_encodes_very_long_and_mixed_length_words(codec, library):
    rng = random.Random(21)
    long_words = [
        "".join(rng.choices("etaoinshr", k=300_000)),
        "=" * 100_001,
        "あい" * 20_000,
    ]
    mixed_length_words = [
        "".join(rng.choices("etaoin", k=size)) for size in range(130, 250, 3)
    ]
    assert_same_ids(codec, library, long_words + mixed_length_words)


def test_sample_digests_match_reference_tokenizer(spark, sample_dir, library):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    for doc, row in zip(
        docs, sorted(token_round_trip(spark, sample_dir).collect()), strict=True
    ):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        texts = [
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        ]
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert row == (doc["doc_id"], len(ids), *digests)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec, library):
    rng = random.Random(9)
    id_lists = [rng.choices([*range(90, 260), 50256, 60000], k=8) for _ in range(500)]
    rows = list(enumerate([*id_lists, None, [None, -1, 64]]))
    df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    decoded_df = bpe.decode_tokens(df, codec)
    assert column(decoded_df, "decoded") == [
        *library.decode_batch(id_lists, False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_codec(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
