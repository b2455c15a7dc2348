"""SentencePiece encoding and decoding of text columns. `viterbi` segments each distinct word into pieces."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from fleetpulse.llm.viterbi import UNKNOWN, Segmenter
from fleetpulse.llm.vocabulary import Vocabulary, read_model
from fleetpulse.llm.workers import decode_texts, cache_per_worker, slice_by_size

UNDECODABLE = re.compile("[\udc80-\udcff]")

# Bytes of text encoded per batch. Words are deduplicated per batch, so larger batches repeat less work.
BYTES_AT_ONCE = 1 << 22

# Number of ids decoded per batch.
IDS_AT_ONCE = 1 << 18


def _dictionary_encode_words(
    texts: list[bytes],
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, with leading spaces, and the word offsets of all text boundaries."""
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return words.dictionary_encode(), np.searchsorted(offsets, text_offsets)


class _Encoder:
    """Encodes texts inside a worker."""

    def __init__(self, model_file: bytes):
        self.vocabulary = vocabulary = Vocabulary(model_file)
        self.segmenter = Segmenter(vocabulary)
        self.byte_ids = np.array(
            [
                vocabulary.byte_ids.get(byte, vocabulary.unknown_id)
                for byte in range(256)
            ],
            np.int32,
        )

    def _word_ids(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode each word. Unknown characters use byte fallback if available, otherwise one unknown token per run."""
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        is_char_start = data >> 6 != 0b10
        byte_to_char = is_char_start.cumsum() - 1
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        last_piece, on_path = self.segmenter.best_paths(
            code_points, np.diff(byte_to_char[offsets[:-1]], append=len(code_points))
        )

        needs_fallback = (last_piece == UNKNOWN)[byte_to_char]
        ids = np.where(
            needs_fallback,
            self.byte_ids[data],
            self.segmenter.ids[last_piece][byte_to_char],
        )
        emit_mask = on_path[byte_to_char] & (needs_fallback | is_char_start)
        is_unknown = emit_mask & (ids == self.vocabulary.unknown_id)
        is_repeated_unknown = is_unknown & np.roll(is_unknown, 1)
        is_repeated_unknown[offsets[:-1]] = False
        emit_mask &= ~is_repeated_unknown
        return pa.ListArray.from_arrays(
            np.append(0, emit_mask.cumsum())[offsets], ids[emit_mask]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = _dictionary_encode_words(
            [self.vocabulary.normalised(text).encode() for text in decode_texts(texts)]
        )
        ids_per_word = self._word_ids(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )


def _decode_utf8_lossy(data: bytes | None) -> str | None:
    return (
        None
        if data is None
        else UNDECODABLE.sub("\ufffd", data.decode(errors="surrogateescape"))
    )


class _Decoder:
    """Decodes ids inside a worker. Each piece also has a text-initial surface form without the dummy prefix space."""

    def __init__(self, model_file: bytes):
        vocabulary = Vocabulary(model_file)
        literal_space_ids = (vocabulary.byte_ids.get(ord(" ")), vocabulary.unknown_id)
        initial_surfaces = (
            (
                surface.removeprefix(b" ")
                if vocabulary.adds_space and piece_id not in literal_space_ids
                else surface
            )
            for piece_id, surface in enumerate(vocabulary.surfaces)
        )
        self.spellings = pa.array(
            [*vocabulary.surfaces, *initial_surfaces], pa.binary()
        )
        self.is_visible = np.array(list(map(bool, vocabulary.surfaces)))
        self.unknown_id = vocabulary.unknown_id

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        offsets = np.append(
            0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        vocab_size = len(self.is_visible)
        ids = id_lists.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown_id)
        visible_positions = np.append(np.flatnonzero(self.is_visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        texts = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.spellings.take(ids), mask=id_lists.is_null()
            ),
            b"",
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(map(_decode_utf8_lossy, texts.to_pylist()), pa.string())


class PieceCodec:
    """Row-wise column functions for one SentencePiece model, unaffected by duplicate rows or other columns."""

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        model_file = read_model(model_path)
        self.vocabulary = Vocabulary(model_file)
        self._encoder = cache_per_worker(spark, _Encoder, model_file)
        self._decoder = cache_per_worker(spark, _Decoder, model_file)

    def encode(self, text: Column) -> Column:
        """Encode text as piece ids, without truncation or BOS/EOS tokens. Null or empty text returns an empty array.

        Like `decode`, this is row-wise: duplicates and other columns have no effect, and an empty table stays empty.
        """
        get_encoder = self._encoder

        @arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in slice_by_size(pc.binary_length(texts), BYTES_AT_ONCE):
                    yield get_encoder().encode(texts[rows])

        return encode_pieces(text.cast("binary"))

    def decode(self, ids: Column) -> Column:
        """Decode an array of piece ids to text. A null array returns null.

        Control ids are skipped, null or out-of-range ids decode as the model's unknown token, and each invalid
        UTF-8 byte becomes U+FFFD. As in standard SentencePiece, U+2581 in the original text decodes as a space.
        """
        get_decoder = self._decoder

        @arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for rows in slice_by_size(id_lists.value_lengths(), IDS_AT_ONCE):
                    yield get_decoder().decode(id_lists[rows])

        return decode_pieces(ids)
