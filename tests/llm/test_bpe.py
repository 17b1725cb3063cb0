import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowferry.llm import bpe
from rowferry.llm.jobs import LOSSLESS_TOKENIZER, TRAINING_TOKENIZER
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_prose

PIECES = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "'s",
    "'LL",
    "a",
    "aa",
    "Σ",
    "7",
    "!",
    "́",
    "<|endoftext|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_prose(1, 3000),
    "it's <|endoftext|>  <|ENDOFTEXT|><|startoftext|>x",
    "ab" * 5000,
    " " * 999 + "x",
]


@cache
def both(name):
    return bpe.Tokenizer.load(name), tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


@pytest.mark.parametrize("name", [LOSSLESS_TOKENIZER, TRAINING_TOKENIZER])
def test_encode_matches_tokenizers_library(spark, name):
    tokenizer, reference = both(name)
    actual = index_by_doc_id(bpe.encode(documents(spark, TEXTS), tokenizer))
    for doc_id, text in enumerate(TEXTS):
        assert (
            actual[doc_id].ids
            == reference.encode(text or "", add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", [LOSSLESS_TOKENIZER, TRAINING_TOKENIZER])
@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES) | st.text(max_size=4), max_size=12).map(
            "".join
        ),
        max_size=8,
    )
)
def test_encode_matches_tokenizers_library_on_arbitrary_text(name, texts):
    tokenizer, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("name", [LOSSLESS_TOKENIZER, TRAINING_TOKENIZER])
def test_encode_matches_tokenizers_library_on_latin_characters(name):
    tokenizer, reference = both(name)
    texts = [
        f"a{char}'s 1{char} {char}  b{char}{char}" for char in map(chr, range(0x300))
    ]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_encode_decode_round_trip(spark):
    tokenizer, _ = both(LOSSLESS_TOKENIZER)
    rows = bpe.decode(
        bpe.encode(documents(spark, TEXTS), tokenizer), tokenizer
    ).collect()
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]


def test_decode_handles_truncated_characters_unknown_ids_and_nulls(spark):
    tokenizer, reference = both(LOSSLESS_TOKENIZER)
    id_lists = [reference.encode("😀").ids[:1], [64, 999_999, 50256], [], None]
    actual = index_by_doc_id(
        bpe.decode(
            spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<int>"),
            tokenizer,
        )
    )
    for doc_id, ids in enumerate(id_lists):
        assert actual[doc_id].decoded == reference.decode(
            ids or [], skip_special_tokens=False
        )


def test_encode_overwrites_ids_and_preserves_other_columns_and_duplicate_rows(spark):
    tokenizer, _ = both(LOSSLESS_TOKENIZER)
    docs = documents(spark, [(None, "a"), (None, "a")]).withColumns(
        {"ids": F.lit("x"), "source": F.lit("s")}
    )
    assert [tuple(row) for row in bpe.encode(docs, tokenizer).collect()] == [
        (None, "a", [64], "s")
    ] * 2


def test_load_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(Path(os.environ["TOKENIZER_DIR"], LOSSLESS_TOKENIZER).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="NFKC"):
        bpe.Tokenizer.load("other.json", str(tmp_path))
