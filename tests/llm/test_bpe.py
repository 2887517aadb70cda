import random
from hashlib import sha256

import pytest
import tiktoken

from playledger.llm.bpe import SPLIT_PATTERN, BytePairCodec, read_ranks, tokenize
from playledger.llm.jobs import token_round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    read_sample_column,
)
from tests.support.compare import values

BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def encode():
    ranks = {token: rank for rank, token in enumerate(read_ranks())}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference.encode_ordinary(text or "")


def test_token_ids_match_tiktoken_and_round_trip(spark, encode):
    rng, vocab = random.Random(1), read_ranks()
    chars = " \n\t\r\x00\x1c\x85 ▁　's'LLé漢😀07.-_=<>|"
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> <unk> it's",
        "=" * 5001,
        " ".join(generate_words(rng, 60_000)),
    ]
    texts += ["".join(rng.choices(chars, k=200)) for _ in range(200)]
    random_sequences = [b"".join(rng.choices(vocab, k=200)) for _ in range(200)]
    texts += [sequence.decode(errors="ignore") for sequence in random_sequences]
    codec = BytePairCodec(vocab)
    encoded_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "token_ids", codec.encode("text")
    )
    result = collect_by_doc_id(
        encoded_df.withColumn("back", codec.decode("token_ids")), "token_ids", "back"
    )
    assert result == {
        doc_id: (encode(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }


def test_merges_lowest_rank_first_and_preserves_whole_tokens(spark):
    codec = BytePairCodec([*BYTES, b"bc", b"ab", b"aa", b"xyz"])
    encoded_df = tokenize(
        make_documents_df(spark, {1: "abc", 2: "aaa", 3: "xyz"}), codec
    )
    assert values(encoded_df, "doc_id", "token_ids") == [
        (1, [97, 256]),
        (2, [258, 97]),
        (3, [259]),
    ]


def test_pattern_that_skips_characters_is_lossy(spark):
    encoded_df = tokenize(
        make_documents_df(spark, {1: "a", 2: "a b", 3: None}),
        BytePairCodec(BYTES, r"\w+"),
    )
    assert collect_by_doc_id(encoded_df, "n_tokens", "lossless") == {
        1: (1, True),
        2: (2, False),
        3: (0, True),
    }


def test_partition_with_only_empty_texts_yields_no_tokens(spark):
    encoded_df = tokenize(
        make_documents_df(spark, {1: "", 2: None}, partitions=1), BytePairCodec(BYTES)
    )
    assert collect_by_doc_id(encoded_df, "token_ids", "lossless") == {
        1: ([], True),
        2: ([], True),
    }


def test_encodes_correctly_when_distinct_words_exceed_cache_size(spark, encode):
    rng = random.Random(2)
    texts = {
        doc_id: " ".join([*generate_words(rng, 10_000), "long" * 10])
        for doc_id in range(36)
    }
    encoded_df = tokenize(
        make_documents_df(spark, texts, partitions=1), BytePairCodec(read_ranks())
    )
    assert collect_by_doc_id(encoded_df, "token_ids") == {
        doc_id: (encode(text),) for doc_id, text in texts.items()
    }


def test_decodes_missing_ids_to_empty_bytes_and_invalid_ids_to_null(spark):
    id_lists = [None, [], [104, 105], [256], [-1], [104, None]]
    df = spark.createDataFrame(enumerate(id_lists), "at int, ids array<int>")
    rows = values(df.select("at", BytePairCodec(BYTES).decode("ids")))
    assert [decoded for _, decoded in rows] == [b"", b"", b"hi", None, None, None]


def test_rejects_vocabulary_with_missing_byte():
    with pytest.raises(ValueError):
        BytePairCodec(BYTES[1:])


def test_job_hashes_token_ids_and_decoded_bytes(spark, sample, encode):
    def compute_expected(text):
        ids = encode(text)
        joined_ids = " ".join(map(str, ids))
        return (
            len(ids),
            sha256(joined_ids.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    texts = sorted(read_sample_column(sample, "documents", "text").items())
    assert values(token_round_trip(spark, sample)) == [
        (doc_id, *compute_expected(text)) for doc_id, text in texts
    ]
