import hashlib
import re
import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import bpe, jobs
from playmart.llm.vocabulary import (
    SPLIT_PATTERN,
    TextEncoder,
    merge_bytes,
    read_ranks,
    resolve_tokenizer_path,
    make_word_splitter,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_numbered_documents,
    generate_prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(jobs.RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text("aet 's\n1é"))
def test_split_and_merge_match_tiktoken(ranks, library, text):
    words = make_word_splitter(SPLIT_PATTERN)(text)
    assert [
        token for word in words for token in merge_bytes(word.encode(), ranks)
    ] == library.encode_ordinary(text)


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, library):
    expected = Counter()
    for doc_id, text in read_texts(corpus).items():
        ids = library.encode_ordinary(text)
        expected[
            doc_id,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (packed(ids), text.encode())
            ),
        ] += 1
    assert to_multiset(jobs.token_round_trip(spark, corpus)) == expected


def test_encodes_every_row_regardless_of_block_boundaries(
    spark, ranks, library, monkeypatch
):
    monkeypatch.setattr(bpe, "RUN_CHARS", 1500)
    monkeypatch.setattr(bpe, "RUNS_PER_BLOCK", 2)
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, generate_prose(seed)) for seed in range(200, 240)),
    ]
    encoded = bpe.encode(
        with_conflicting_columns(documents(spark, rows)).repartition(3), ranks
    )
    expected = ((doc_id, library.encode_ordinary(text or "")) for doc_id, text in rows)
    actual = Counter(
        (doc_id, n_tokens, packed(ids)) for doc_id, n_tokens, ids in encoded.collect()
    )
    assert actual == Counter(
        (doc_id, len(ids), packed(ids)) for doc_id, ids in expected
    )


def test_bucket_count_scales_with_distinct_words_not_corpus_size(
    spark, ranks, monkeypatch
):
    monkeypatch.setattr(bpe, "BUCKET_BYTES", 1000)

    def count_buckets(texts: list[str]) -> int:
        plan = (
            bpe.encode(create_numbered_documents(spark, texts).repartition(3), ranks)
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )
        return int(re.search(r"RepartitionByExpression \[bucket#\d+\], (\d+)", plan)[1])

    small_text, large_text = (
        " ".join(map(str, range(10**5, 10**5 + num_words)))
        for num_words in (5_000, 50_000)
    )
    assert count_buckets([small_text] * 30) == count_buckets([small_text])
    assert count_buckets([large_text]) == pytest.approx(
        10 * count_buckets([small_text]), rel=0.25
    )


def test_shuffle_preserves_token_ids_of_every_byte_width(spark):
    ids = [0, 127, 128, 255, 2**14 - 1, 2**14, 2**21, 2**28 - 1, 2**28, 2**31 - 1]
    letters = "abcdefghij"
    encoded = bpe.encode(
        documents(spark, [(1, letters)]), dict(zip(map(str.encode, letters), ids))
    )
    assert encoded.collect() == [(1, len(ids), ids)]


def test_null_and_empty_texts_have_no_tokens(spark, ranks):
    encoded = bpe.encode(documents(spark, [(1, None), (2, "")]), ranks)
    assert sorted(bpe.decode(encoded, ranks).collect()) == [
        (1, 0, [], b""),
        (2, 0, [], b""),
    ]


def test_round_trip_with_custom_vocabulary_and_pattern(spark):
    custom_ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode(
        documents(spark, [(1, "Grüße 漢字 😀")]), custom_ranks, r"\S+|\s+"
    )
    assert bpe.decode(encoded, custom_ranks).first().decoded.decode() == "Grüße 漢字 😀"


def test_decode_preserves_partial_utf8_and_returns_null_for_unknown_ids(spark, ranks):
    arrow_table = pa.table(
        {"token_ids": [[ranks[b"\xf0"], ranks[b"a"]], [1, 99_999], [-1, None], None]}
    )
    decoded = bpe.decode(
        spark.createDataFrame(arrow_table).selectExpr("CAST(token_ids AS array<int>)"),
        ranks,
    )
    assert to_multiset(decoded, "decoded") == Counter({(b"\xf0a",): 1, (None,): 3})


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_text_encoder_matches_huggingface_tokenizer(name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    encoder = TextEncoder(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    for text in (text or "" for _, text in EDGE_CASE_ROWS):
        assert (
            encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
        )
