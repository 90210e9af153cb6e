import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from oddsmith.execution import create_local_dataframe
from oddsmith.llm import pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_random_text,
)


@pytest.fixture
def proto():
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    )


@pytest.mark.parametrize("kind", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
def test_token_ids_match_sentencepiece_and_round_trip(spark, proto, kind):
    rng = random.Random(8)
    proto.trainer_spec.model_type = kind
    parts = [
        "the",
        "there",
        "therefore",
        "ing",
        " ",
        "  ",
        "\n",
        "\t",
        "é",
        "梦",
        "\U0001f9ff",
        "<s>",
        "12",
        ");",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)]
    if kind == TrainerSpec.BPE:
        texts += [
            *EDGE_CASE_TEXTS,
            " " * 37,
            "a" * 20_001,
            make_random_text(rng, 30_000),
        ]
    else:
        # Use synthetic integer scores so sums are exact. Exclude repeated symbols, since their segmentations tie.
        for piece in proto.pieces:
            piece.score = -rng.randint(1, 50_000)
        texts = [
            text for text in texts if not any(part * 2 in f" {text}" for part in parts)
        ]
    model = pieces.parse_model(proto.SerializeToString())
    reference = SentencePieceProcessor()
    reference.load_from_serialized_proto(proto.SerializeToString())
    decoded_df = pieces.decode(
        pieces.encode(make_documents(spark, [*texts, "a\u2581b"]), model), model
    )
    expected = [
        (None if text is None else reference.encode(text), text, True) for text in texts
    ]
    assert collect_by_id(decoded_df, "token_ids", "decoded", "round_trip") == [
        *expected,
        (reference.encode("a b"), "a b", False),
    ]


def test_decode_handles_null_special_and_invalid_token_ids(spark, proto):
    model = pieces.parse_model(proto.SerializeToString())
    word_id = model.ids[" the"]
    sequences = [
        None,
        [],
        [word_id, 2],
        [1, word_id, word_id],
        [word_id, None, -1, 10**6],
        [model.byte_ids[0xC3]],
    ]
    decoded_df = pieces.decode(
        create_local_dataframe(
            spark, enumerate(sequences), "doc_id bigint, token_ids array<int>"
        ),
        model,
    )
    assert collect_by_id(decoded_df, "decoded") == [
        None,
        "",
        "the",
        "the the",
        "the" + "�" * 3,
        "�",
    ]


def test_rejects_model_without_byte_fallback(proto):
    proto.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        pieces.parse_model(proto.SerializeToString())
