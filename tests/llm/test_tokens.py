from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tillstream.llm import tokens
from tillstream.llm.tokens import UNICODE_SPACES, Encoder, count_tokens, tokenizer_path

TEXT_FRAGMENTS = [
    *"     \n\n\t\r.,.,'s1é中́\x00\x1c",
    "the",
    "The",
    "'ll",
    "...",
    "<|endoftext|>",
    "<s>",
    *map(chr, UNICODE_SPACES),
]


def encode_with_library(name, texts):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunking_and_caching_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "CHUNKS_REMEMBERED", 10_000)
    rng = Random(2)
    encoder = Encoder(tokenizer_path(name))
    assert ord(" ") in encoder.safe_marks
    for _ in range(4):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(3000)
        ]
        expected = encode_with_library(name, texts)
        assert encoder.encode(pa.array(texts)).to_pylist() == expected
        assert encoder.count(pa.array(texts)).to_pylist() == [
            len(ids) for ids in expected
        ]


def test_text_is_not_split_where_a_token_spans_a_word_boundary(tmp_path):
    Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    encoder = Encoder(str(tmp_path / "spanning.json"))
    assert ord(" ") not in encoder.safe_marks
    assert encoder.encode(pa.array(["e e"])).to_pylist() == [[2, 0]]


def test_counts_tokens_for_every_row_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, "same", "same", TextGenerator().write(100_000)]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "n_tokens n_bytes"
    )
    counts_df = count_tokens(
        docs, tokenizer_path("byte_bpe_50k.json"), batch_bytes=1000
    )
    encodings = encode_with_library("byte_bpe_50k.json", [text or "" for text in texts])
    expected = [
        (len((text or "").encode()), len(ids))
        for text, ids in zip(texts, encodings, strict=True)
    ]
    assert_rows_equal(counts_df.select("n_bytes", "n_tokens"), expected)
