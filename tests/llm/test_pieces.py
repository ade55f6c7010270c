from __future__ import annotations

import struct
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from spendloom.llm import queries
from spendloom.llm.pieces.coding import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from spendloom.llm.pieces.vocabulary import NORMAL, UNKNOWN, USER_DEFINED, Vocabulary
from tests.compare import assert_rows_equal, explain_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(queries.tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library(vocabulary) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=vocabulary.model_file)


def build_unigram_model(pieces: list[tuple[str, float, int]]) -> bytes:
    """Build a serialized unigram model with default settings from (text, score, type) tuples."""
    entries = [
        b"\x0a%c%b\x15%b\x18%c"
        % (len(text.encode()), text.encode(), struct.pack("<f", score), piece_type)
        for text, score, piece_type in [("<unk>", 0, UNKNOWN), *pieces]
    ]
    return b"".join(b"\x0a%c%b" % (len(entry), entry) for entry in entries)


def test_piece_ids_query_matches_sentencepiece_in_single_pass(
    spark, small_data, sample_texts, library
):
    expected_ids = library.encode(list(sample_texts.values()))
    result = queries.piece_ids(spark, small_data)
    assert_rows_equal(
        result,
        [
            (doc_id, ids, len(ids), True)
            for doc_id, ids in zip(sample_texts, expected_ids)
        ],
    )
    assert (
        "Exchange" not in explain_plan(result)
        and explain_plan(result, "simple").count("ArrowEvalPython") == 1
    )


def test_encoder_matches_sentencepiece_on_random_pieces_and_whitespace(
    vocabulary, library
):
    rng = Random(0)
    pieces = [text.replace("▁", " ") for text in vocabulary.normal_pieces()]
    pools = (
        pieces,
        pieces[:500],
        [" ", "   ", "a", "aa", "=", "-", "\n", "\r", "▁", "🦀", "\x00", "ก", "<s>"],
    )
    texts = [
        "".join(rng.choices(pool, k=rng.randrange(25)))
        for pool in pools
        for _ in range(3_000)
    ]
    texts += [
        char * count + suffix
        for char in " =a"
        for count in range(70)
        for suffix in ("", "x", "1")
    ]
    assert PieceEncoder.of(vocabulary)(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_encoder_matches_sentencepiece_for_any_word_length(vocabulary, library):
    texts = [
        "a" * 100_001,
        " " * 5_003 + "x",
        "".join(Random(0).choices("acgt", k=20_000)),
        "short words",
    ]
    assert PieceEncoder.of(vocabulary)(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_decoder_matches_sentencepiece_on_random_ids(vocabulary, library):
    rng = Random(0)
    id_lists = [
        rng.choices(range(size), k=rng.randrange(8))
        for size in (300, 32_000)
        for _ in range(2_000)
    ]
    assert PieceDecoder.of(vocabulary)(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(id_lists)


def test_unigram_segmentation_matches_sentencepiece(tmp_path):
    rng = Random(0)
    pieces = {
        rng.choice(("", "▁")) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(90)
    }
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_model(
            [
                (p, -rng.randint(64, 999) / 64, NORMAL)
                for p in sorted(pieces | set("▁abc"))
            ]
        )
    )
    samples = [
        "".join(rng.choices("aabbcc ?", k=rng.randrange(30))) for _ in range(2_000)
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(samples)
    assert (
        PieceEncoder.of(Vocabulary.load(path))(pa.array(samples)).to_pylist()
        == expected
    )


def test_rejects_model_with_user_defined_pieces(tmp_path):
    (tmp_path / "special.model").write_bytes(
        build_unigram_model([("<sep>", 0, USER_DEFINED)])
    )
    with pytest.raises(ValueError, match="ordinary pieces"):
        Vocabulary.load(tmp_path / "special.model")


def test_edge_case_rows_round_trip(spark, odd_docs, no_docs, vocabulary, library):
    decoded = decode_pieces(
        encode_pieces(odd_docs, vocabulary).drop("text"), vocabulary
    )
    expected = [
        (doc_id, library.encode(text or ""), text or "", True)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        collect_rows(decoded, "doc_id", "ids", "text", "round_trip"), expected
    )
    assert collect_rows(encode_pieces(no_docs, vocabulary)) == []
    invalid_ids = spark.createDataFrame(
        [(None,), ([None, -1, 99_999],)], "ids array<int>"
    )
    assert_rows_equal(
        collect_rows(decode_pieces(invalid_ids, vocabulary), "text"),
        [("",), (" ⁇ " * 3,)],
    )
