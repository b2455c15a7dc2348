"""Compare encoding, decoding and token counts with the SentencePiece library."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from fleetpulse.llm.piece_codec import PieceCodec, _Encoder
from fleetpulse.llm.queries import piece_round_trip, token_counts
from fleetpulse.llm.token_counts import CHUNK_SIZE, count_tokens
from fleetpulse.llm.transducer import CountingTransducer
from fleetpulse.llm.viterbi import PieceAutomaton, Segmenter
from fleetpulse.llm.vocabulary import read_model
from tests.llm.support import DOCS_DDL, EDGE_CASE_TEXTS, create_df, write_table
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_model())


@pytest.fixture(scope="module")
def transducer() -> CountingTransducer:
    return CountingTransducer(read_model())


@pytest.fixture(scope="module")
def hard_texts(transducer) -> list:
    """Return edge cases, randomly concatenated pieces, and repeats that need context across chunk boundaries."""
    rng = Random(1)
    pieces = list(transducer.vocabulary.ids)
    sources = (pieces, pieces[:500], " \n\r=-.*a")
    random_texts = [
        "".join(rng.choice(rng.choice(sources)) for _ in range(length % 60))
        for length in range(500)
    ]
    repetitive_texts = [
        prefix + unit * 700
        for prefix in ("", "b")
        for unit in ("a", " ", "=", "-", "ab", "\r", "▁", "😀")
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *repetitive_texts,
        *("x" * length for length in range(CHUNK_SIZE - 3, CHUNK_SIZE + 3)),
    ]


@pytest.fixture(scope="module")
def corpus(spark, data_root, hard_texts, tmp_path_factory) -> tuple[str, list[str]]:
    source_texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts = [*source_texts, *hard_texts, "a" * 300_000, "the same words, " * 150_000]
    data_dir = write_table(
        tmp_path_factory.mktemp("tokens"),
        "documents",
        DOCS_DDL,
        [(None, None), *enumerate(texts)],
    )
    return data_dir, ["", *(text or "" for text in texts)]


def test_output_links_yield_all_pieces_ending_at_each_position():
    pieces = ["he", "she", "his", "hers", "e", "shell"]
    text = "ushers shelhis"
    automaton, state = PieceAutomaton(pieces), 0
    for end, char in enumerate(text, 1):
        match = state = automaton.step(state, char)
        matched_pieces = {automaton.piece[state]} - {""}
        while match := automaton.output[match]:
            matched_pieces.add(automaton.piece[match])
        assert matched_pieces == {
            piece for piece in pieces if text[:end].endswith(piece)
        }


def test_token_ids_match_sentencepiece_and_round_trip(spark, library, corpus):
    data_dir, texts = corpus
    actual = collect_sorted_rows(
        piece_round_trip(spark, data_dir), "doc_id", "ids", "round_trip"
    )
    assert [row[1:] for row in actual] == [
        (library.encode(text), "▁" not in text) for text in texts
    ]


def test_text_without_spaces_uses_vectorized_path_and_matches_sentencepiece(
    library, transducer, monkeypatch
):
    monkeypatch.delattr(Segmenter, "_relax_alone")
    rng = Random(2)
    pieces = [piece for piece in transducer.vocabulary.ids if " " not in piece]
    ideographs = [chr(code) for code in range(0x4E00, 0x5E00)]
    texts = [
        "".join(rng.choices(source, k=3000))
        for source in (ideographs, ideographs + pieces)
    ]
    assert _Encoder(read_model()).encode(
        pa.array(texts, pa.binary())
    ).to_pylist() == library.encode(texts)


def test_token_counts_match_sentencepiece(spark, library, corpus):
    data_dir, texts = corpus
    expected = [
        (len(text.encode()), len(ids), len(ids) > 4096)
        for text, ids in zip(texts, library.encode(texts))
    ]
    assert [
        row[1:] for row in collect_sorted_rows(token_counts(spark, data_dir))
    ] == expected


def test_token_counts_are_correct_across_windows_and_transition_cache_evictions(
    library, transducer, hard_texts, monkeypatch
):
    monkeypatch.setattr("fleetpulse.llm.token_counts.WINDOW", 5 * CHUNK_SIZE)
    texts = [
        *hard_texts[-40:],
        *("y" * (5 * CHUNK_SIZE + offset) for offset in (-2, -1, 0)),
    ]
    counts = count_tokens(transducer, pa.array(texts, pa.binary()), most_transitions=50)
    assert counts.tolist() == [len(ids) for ids in library.encode(texts)]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text(max_size=150) | st.text("ehtinr .", max_size=150), max_size=8
    )
)
def test_token_counts_match_sentencepiece_for_arbitrary_text(
    library, transducer, texts
):
    counts = count_tokens(transducer, pa.array(texts, pa.binary()))
    assert counts.tolist() == [len(library.encode(text)) for text in texts]


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, library):
    rng = Random(2)
    id_lists = [
        [rng.randrange(rng.choice([3, 262, 32000])) for _ in range(length % 9)]
        for length in range(400)
    ]
    ids_df = create_df(
        spark,
        "n long, ids array<int>",
        enumerate([*id_lists, [1, 35, 264], None, [-1, None, 32000]]),
    )
    decoded = collect_sorted_rows(
        ids_df.select("n", PieceCodec(spark).decode(col("ids")))
    )
    expected = [
        *(library.decode(ids) for ids in [*id_lists, [1, 35, 264]]),
        None,
        library.decode([0, 0, 0]),
    ]
    assert [text for _, text in decoded] == expected


def test_codec_preserves_row_order_across_sub_batches(
    spark, library, hard_texts, monkeypatch
):
    monkeypatch.setattr("fleetpulse.llm.piece_codec.BYTES_AT_ONCE", 700)
    monkeypatch.setattr("fleetpulse.llm.piece_codec.IDS_AT_ONCE", 90)
    texts = [None, "", *hard_texts[-60:], *EDGE_CASE_TEXTS, None]
    codec = PieceCodec(spark)
    docs = (
        create_df(spark, DOCS_DDL, enumerate(texts))
        .coalesce(1)
        .withColumn("ids", codec.encode(col("text")))
    )

    actual = collect_sorted_rows(
        docs.select(
            "doc_id", "ids", codec.decode(when(col("text").isNotNull(), col("ids")))
        )
    )

    expected_ids = library.encode([text or "" for text in texts])
    assert [row[1:] for row in actual] == [
        (ids, text and library.decode(ids)) for ids, text in zip(expected_ids, texts)
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_selects_highest_scoring_segmentation(
    spark, hard_texts, tmp_path, byte_fallback
):
    """Use a synthetic unigram model built from the BPE pieces with random scores."""
    model = ModelProto.FromString(read_model())
    rng = Random(3)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model.trainer_spec.UNIGRAM,
        byte_fallback,
    )
    model.normalizer_spec.remove_extra_whitespaces = not byte_fallback
    del model.pieces[3 : 3 if byte_fallback else 259]
    for piece in model.pieces:
        piece.score = -rng.randrange(16, 160) / 8
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    docs = create_df(spark, DOCS_DDL, enumerate(hard_texts)).coalesce(1)
    encoded = collect_sorted_rows(
        docs.select("doc_id", PieceCodec(spark, str(path)).encode(col("text")))
    )

    expected = SentencePieceProcessor(model_file=str(path)).encode(
        [text or "" for text in hard_texts]
    )
    assert [ids for _, ids in encoded] == expected
