"""SentencePiece encoding and decoding, using a Viterbi search shared across words with a common prefix.

Each task pre-tokenizes its texts, sorts the distinct words and traverses their trie depth-first. Each node stores the
best segmentation of its prefix, so only the characters after the prefix shared with the previous word are processed.

For a unigram model, the best segmentation maximizes the sum of piece scores. BPE scores are merge ranks, so their sum
is meaningless. Instead, a transition between two pieces scores 0 if applying BPE to their concatenation yields exactly
those two pieces, and is disallowed otherwise. The only remaining path is the one that BPE would produce;
see Berglund and van der Merwe, "Formalizing BPE tokenization" (2023).
"""

import math
import sys
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from oddsmith.batches import to_list_array
from oddsmith.functions.columns import column
from oddsmith.llm.arrays import (
    to_byte_buffer,
    to_code_points,
    combine_chunks,
    from_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    slice_by_weight,
)
from oddsmith.llm.rows import make_text_udf, to_valid_utf8, with_struct_fields
from oddsmith.sources.filesystem import read_bytes

# SentencePiece's space marker. This module uses a literal space to mark the start of a word instead.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Bytes of text processed per trie.
_TRIE_BYTES = 1 << 24
_ITEMS_PER_BATCH = 1 << 16


class SentencePieceModel(NamedTuple):
    """The ``ids`` and ``scores`` of normal pieces, the 256 byte fallback ids, and the surface form of every id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    merges: bool
    leading_blank: bool


def load_model(spark: SparkSession, path: str) -> SentencePieceModel:
    """Load a ``.model`` file from any filesystem that Spark supports."""
    return parse_model(read_bytes(spark, path))


def parse_model(serialized: bytes) -> SentencePieceModel:
    """Parse a unigram or BPE model. It must be lossless, with byte fallback and no normalization."""
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    ids = {}
    scores = {}
    byte_ids = [0] * 256
    surfaces = []
    for piece_id, entry in enumerate(proto.pieces):
        piece = entry.piece.replace(_SPACE_MARKER, " ")
        if entry.type == piece_types.NORMAL:
            ids[piece], scores[piece] = piece_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        else:
            surfaces.append(
                trainer.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
    checks = {
        "is neither unigram nor BPE": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "normalizes its input": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has user-defined or unused pieces": {
            piece_types.USER_DEFINED,
            piece_types.UNUSED,
        }
        & {p.type for p in proto.pieces},
        "has pieces that span words": any(" " in piece.lstrip(" ") for piece in ids),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(
            f"This SentencePiece model is not supported: it {' and '.join(errors)}."
        )
    is_bpe = trainer.model_type == TrainerSpec.BPE
    return SentencePieceModel(
        ids, scores, byte_ids, surfaces, is_bpe, normalizer.add_dummy_prefix
    )


def encode(docs: DataFrame, model: SentencePieceModel, text: str = "text") -> DataFrame:
    """Tokenize each text, adding ``n_tokens``, ``token_ids`` and ``round_trip`` (whether decoding restores the text).

    No BOS or EOS tokens are added, and no shuffle is needed. A null text yields null ids and an empty text an empty
    list. Out-of-vocabulary characters fall back to bytes. Ties are broken by the leftmost merge for BPE, and by the
    longest final piece for unigram paths. As in SentencePiece itself, U+2581 is treated as a space, so a text that
    contains it fails the round trip.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    schema = "n_tokens int, token_ids array<int>, round_trip boolean"
    encode_udf = make_text_udf(
        lambda texts: _encode(texts, SentencePieceModel(*broadcast_model.value)),
        schema,
        _TRIE_BYTES,
    )
    return with_struct_fields(docs, encode_udf(to_valid_utf8(text)))


def decode(
    df: DataFrame,
    model: SentencePieceModel,
    token_ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode token ids and add the text as the ``output`` column.

    A null list decodes to null, and control tokens decode to an empty string. Invalid UTF-8 bytes, null ids and
    out-of-vocabulary ids decode to the replacement character.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return combine_chunks(
            _decode(id_lists, SentencePieceModel(*broadcast_model.value))
        )

    decoded = decode_udf(column(token_ids).try_cast("array<int>"))
    return with_struct_fields(
        df, F.struct(F.make_valid_utf8(decoded.cast("string")).alias(output))
    )


def _encode(
    texts: pa.Array, model: SentencePieceModel
) -> tuple[pa.Array, pa.Array, pa.Array]:
    words, counts = zip(
        *(
            _pretokenize(texts[batch], model.leading_blank)
            for batch in slice_by_bytes(texts)
        )
    )
    words = pa.chunked_array(words).dictionary_encode().chunks
    order = pc.sort_indices(
        vocabulary := words[0].dictionary if words else pa.array([], pa.string())
    )
    ids_by_word = (
        _Lattice(model)
        .segment_sorted(vocabulary.take(order))
        .take(pc.sort_indices(order))
    )
    ids_by_word = combine_chunks(
        pa.chunked_array(
            [ids_by_word.take(chunk.indices) for chunk in words], ids_by_word.type
        )
    )
    offsets = ids_by_word.offsets.take(lengths_to_offsets(np.concatenate(counts)))
    token_ids = pa.ListArray.from_arrays(
        offsets, ids_by_word.values, mask=texts.is_null()
    )
    round_trip = pc.equal(_decode(token_ids, model), texts.cast(pa.binary())).fill_null(
        True
    )
    return token_ids.value_lengths(), token_ids, combine_chunks(round_trip)


def _decode(token_ids: pa.ListArray, model: SentencePieceModel) -> pa.ChunkedArray:
    surfaces = pa.array(
        [*model.surfaces, "\N{REPLACEMENT CHARACTER}".encode()], pa.binary()
    )
    # If a text starts with a normal piece, strip the dummy prefix space added during encoding.
    has_leading_space = np.zeros(len(surfaces), bool)
    has_leading_space[
        [piece_id for piece, piece_id in model.ids.items() if piece.startswith(" ")]
    ] = model.leading_blank

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32),
            len(surfaces) - 1,
        )
        data, piece_offsets = to_byte_buffer(surfaces.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        starts = offsets[:-1][np.diff(offsets) > 0]
        prefix_positions = starts[
            has_leading_space[ids[np.searchsorted(piece_offsets, starts, "right") - 1]]
        ]
        texts = from_byte_buffer(
            np.delete(data, prefix_positions),
            offsets - np.searchsorted(prefix_positions, offsets),
            pa.binary(),
        )
        return pc.if_else(id_lists.is_valid(), texts, None)

    batches = slice_by_weight(
        token_ids.value_lengths().fill_null(0).to_numpy(), _ITEMS_PER_BATCH
    )
    return pa.chunked_array(
        [decode_batch(token_ids[batch]) for batch in batches], pa.binary()
    )


def _pretokenize(
    texts: pa.Array, add_dummy_prefix: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including their leading spaces, and the word count per text."""
    data, offsets = to_byte_buffer(pc.replace_substring(texts, _SPACE_MARKER, " "))
    if add_dummy_prefix:
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries, pa.string()), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _with_common_prefix_lengths(words: pa.Array) -> Iterator[tuple[str, int]]:
    """Yield each of the sorted, distinct words with the length of the prefix it shares with the previous word."""
    for batch_start in range(0, len(words), _ITEMS_PER_BATCH):
        batch = words[batch_start : batch_start + _ITEMS_PER_BATCH]
        code_points, offsets = to_code_points(batch)
        prev_lengths = np.append(0, np.diff(offsets[:-1]))
        mismatches = np.flatnonzero(
            code_points
            != code_points[concat_ranges(offsets[:-1] - prev_lengths, np.diff(offsets))]
        )
        match_lengths = (
            np.append(mismatches, len(code_points))[
                np.searchsorted(mismatches, offsets[:-1])
            ]
            - offsets[:-1]
        )
        yield from zip(
            batch.to_numpy(zero_copy_only=False),
            np.minimum(match_lengths, prev_lengths).tolist(),
        )


class _Lattice:
    """Finds the best segmentation of each word, caching state transitions and arcs along the way.

    A state is the longest suffix of the input so far that is also a prefix of some piece. An arc is a tuple of a
    piece, its length, its score, its ids in reverse order, and a cache of which pieces it may follow.
    """

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._unknown_score = min(model.scores.values(), default=0) - 10
        # Transition table: state -> next character -> (next state, arcs that end at that node).
        self._steps = {
            sys.intern(piece[:length]): {}
            for piece in ("", *model.ids)
            for length in range(len(piece) + 1)
        }
        self._arcs: dict[str, tuple] = {}

    def segment_sorted(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be distinct and sorted, which is depth-first trie order."""
        transitions = self._steps
        is_bpe = self._model.merges
        ids = array("i")
        end_offsets = array("i")
        # One entry per node from the root to the current node: its state, its forward score, the last piece on its
        # best path, and that piece's ids.
        stack = [("", 0.0, "", None)]
        for word, depth in _with_common_prefix_lengths(words):
            del stack[depth + 1 :]
            state = stack[depth][0]
            for character in word[depth:]:
                state, arcs = transitions[state].get(character) or self._add_step(
                    state, character
                )
                best = None
                for piece, length, score, piece_ids, may_follow in arcs:
                    _, forward_score, prev_piece, _ = stack[-length]
                    if is_bpe:
                        if (is_valid_pair := may_follow.get(prev_piece)) is None:
                            is_valid_pair = may_follow[prev_piece] = self._stay_apart(
                                prev_piece, piece
                            )
                        if is_valid_pair:
                            best = state, forward_score, piece, piece_ids
                            break
                    elif best is None or forward_score + score > best[1]:
                        best = state, forward_score + score, piece, piece_ids
                stack.append(best)
            depth = len(word)
            while depth:
                _, _, piece, piece_ids = stack[depth]
                depth -= len(piece)
                ids += piece_ids
            end_offsets.append(len(ids))
        # Backtracking emits each word's ids in reverse. Reversing all ids fixes that but also reverses the word order.
        return to_list_array(
            np.asarray(ids)[::-1].copy(), np.diff(end_offsets, prepend=0)[::-1]
        )[::-1]

    def _add_step(self, state: str, character: str) -> tuple[str, list[tuple]]:
        suffixes = [
            sys.intern(state[start:] + character) for start in range(len(state) + 1)
        ]
        arcs = [
            self._arc(suffix)
            for suffix in suffixes
            if suffix in self._model.ids or len(suffix) == 1
        ]
        self._steps[state][character] = (
            next((suffix for suffix in suffixes if suffix in self._steps), ""),
            arcs,
        )
        return self._steps[state][character]

    def _arc(self, piece: str) -> tuple:
        if piece not in self._arcs:
            model = self._model
            ids = (
                [model.ids[piece]]
                if piece in model.ids
                else [model.byte_ids[byte] for byte in piece.encode()[::-1]]
            )
            self._arcs[piece] = (
                piece,
                len(piece),
                model.scores.get(piece, self._unknown_score),
                array("i", ids),
                {},
            )
        return self._arcs[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE to ``left + right`` yields exactly these pieces. ``left`` may be empty."""
        symbols = list(left + right)
        get_rank = self._model.scores.get
        ranks = [
            get_rank(first + second, -math.inf)
            for first, second in zip(symbols, symbols[1:])
        ]
        while ranks and (best_rank := max(ranks)) > -math.inf:
            merge_index = ranks.index(best_rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)
            del ranks[merge_index]
            for pair_index in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(ranks))
            ):
                ranks[pair_index] = get_rank(
                    symbols[pair_index] + symbols[pair_index + 1], -math.inf
                )
        return symbols == ([left, right] if left else [right])
