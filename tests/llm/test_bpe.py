from __future__ import annotations

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordertrail.llm import bpe, jobs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    random_sentence,
    read_sample_rows,
    sha256,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def by_ranks(vocabularies) -> tiktoken.Encoding:
    entries = map(
        bytes.split, (vocabularies / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec() -> bpe.ByteCodec:
    return bpe.ByteCodec()


CHARACTERS = st.sampled_from(" \n\t\r\x1c\x85\xa0 　'stl1é.") | st.characters(
    codec="utf-8"
)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(st.text(CHARACTERS, max_size=30), min_size=1, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(codec, by_ranks, texts):
    token_ids = codec.encode(pa.array(texts))[0]
    assert token_ids.to_pylist() == [by_ranks.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_cache_eviction_does_not_change_token_ids(by_ranks, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 50)
    codec, rng = bpe.ByteCodec(), random.Random(2)
    for text in (random_sentence(rng, 40) for _ in range(10)):
        assert codec.encode(pa.array([text]))[0].to_pylist() == [
            by_ranks.encode_ordinary(text)
        ]


def test_ids_and_offsets_match_full_text_tokenization(spark, vocabularies):
    tokenizer = Tokenizer.from_file(str(vocabularies / bpe.DEFAULT_VOCABULARY))
    tokenizer.encode_special_tokens = True
    texts = [*EDGE_CASE_TEXTS, random_sentence(random.Random(1), 150_000), "x" * 20_000]
    encoded = bpe.encode(create_documents_df(spark, texts))
    for row, text in zip(collect_sorted(encoded), texts, strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False)
        assert row.ids == expected.ids
        assert row.ends == [end for _, end in expected.offsets]
        assert all(
            start <= trimmed_start
            for start, (trimmed_start, _) in zip(
                row.starts, expected.offsets, strict=True
            )
        )
    assert [row.text for row in collect_sorted(bpe.decode(encoded))] == [
        text or "" for text in texts
    ]


def test_tokens_of_multibyte_character_each_span_whole_character(codec):
    _, starts, ends = (
        column.to_pylist()[0] for column in codec.encode(pa.array(["a🙂 b"]))
    )
    assert list(zip(starts, ends, strict=True)) == [(0, 1), (1, 2), (1, 2), (2, 4)]


def test_decode_handles_truncated_characters_and_unknown_ids(spark, by_ranks):
    token_ids = by_ranks.encode_ordinary("a🙂")
    rows = list(
        enumerate(
            [
                token_ids,
                token_ids[:-1],
                [token_ids[0], None, -5, 10**6],
                [50256],
                [],
                None,
            ]
        )
    )
    decoded = collect_sorted(
        bpe.decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    )
    assert [row.text for row in decoded] == [
        "a🙂",
        "a�",
        "a���",
        "<|endoftext|>",
        "",
        "",
    ]
    assert decoded[1].bytes == by_ranks.decode_bytes(token_ids[:-1])


def test_rejects_non_byte_level_vocabulary(vocabularies):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteCodec(str(vocabularies / "word_bpe_49k.json"))


def test_bpe_round_trip_job_on_sample_corpus(spark, data_root, by_ranks):
    result = collect_sorted(jobs.bpe_round_trip(spark, str(data_root / "sf0.01")))
    for row, document in zip(
        result, read_sample_rows(data_root / "sf0.01"), strict=True
    ):
        token_ids = by_ranks.encode_ordinary(document["text"])
        text = document["text"]
        assert row[1:] == (
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(text),
            len(text),
        )
