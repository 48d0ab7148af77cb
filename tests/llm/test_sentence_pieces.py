import random
import struct

import pytest
import sentencepiece

from forecast_lake.llm.piece_model import PieceModel
from forecast_lake.llm.sentence_pieces import decode_ids, encode_texts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def load_reference_processor(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.proto)


def write_synthetic_model(path, scores, model_type, piece_types=()):
    """Write and load a model with ``<unk>``, then the pieces in ``scores``, and no normalisation."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        score_and_type = struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    pieces = [
        encode_piece(text, score, dict(piece_types).get(text, 1))
        for text, score in scores.items()
    ]
    settings = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, encode_field(1, b"identity")
    )
    path.write_bytes(encode_piece("<unk>", 0, 2) + b"".join(pieces) + settings)
    return PieceModel.load(str(path))


def test_token_ids_match_sentencepiece_and_round_trip(spark, model):
    rng = random.Random(0)
    pieces = list(model.pieces.values())
    random_texts = [
        "".join(rng.choices(pieces[: rng.choice([500, 32000])], k=40))
        for _ in range(150)
    ]
    special_texts = [
        "  two   spaces" + " " * 40,
        "日本語のテキスト 𠜎",
        "a▁b",
        "<s> <0x41>",
        "=" * 100,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *special_texts,
        generate_text(1, 50_000, 2000),
    ]
    docs = with_conflicting_columns(make_numbered_documents(spark, texts))
    encoded_df = encode_texts(docs, model, broadcast_words=200)
    rows = collect_sorted_by_id(decode_ids(encoded_df, model))

    texts = [text or "" for text in texts]
    assert [row["token_ids"] for row in rows] == load_reference_processor(model).encode(
        texts
    )
    assert [row["text"] for row in rows] == [text.replace("▁", " ") for text in texts]
    assert [row["round_trips"] for row in rows] == ["▁" not in text for text in texts]
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}


@pytest.mark.parametrize(
    "kind", [1, 2], ids=["unigram", "bpe with merges in any order"]
)
def test_synthetic_models_match_sentencepiece(spark, tmp_path, kind):
    rng = random.Random(kind)
    pieces = {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(150)}
    sample_score = (
        (lambda: -rng.randint(256, 4096) / 256)
        if kind == 1
        else lambda: -rng.randint(1, 25)
    )
    scores = {
        piece: sample_score()
        for piece in sorted(pieces | {"a", "b", "c", "▁", "▁a", "▁ab"})
    }
    model = write_synthetic_model(tmp_path / "made-up.model", scores, kind)
    texts = ["".join(rng.choices("aaaabbbbcccc z", k=60)) for _ in range(400)]
    rows = collect_sorted_by_id(
        encode_texts(make_numbered_documents(spark, texts), model, lattice_chars=30)
    )
    assert [row["token_ids"] for row in rows] == load_reference_processor(model).encode(
        texts
    )


def test_rejects_unsupported_models(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        write_synthetic_model(
            tmp_path / "made-up.model", {"a": -1, "<b>": 0}, 1, {"<b>": 4}
        )


def test_encoding_handles_null_ids_duplicate_rows_and_empty_input(spark, tmp_path):
    model = write_synthetic_model(
        tmp_path / "made-up.model", {"▁": -1, "a": -1, "b": -1, "ab": -1}, 1
    )
    rows = [(1, "ab b"), (1, "ab b"), (1, "ba"), (None, "ab b")]
    encoded = encode_texts(
        make_documents(spark, rows), model, broadcast_words=0
    ).collect()
    assert sorted(row.token_ids for row in encoded) == [[1, 3, 2], *[[1, 4, 1, 3]] * 3]
    assert encode_texts(make_numbered_documents(spark, []), model).collect() == []


def test_decoding_handles_null_control_and_invalid_token_ids(spark, model):
    word_ids = load_reference_processor(model).encode("word")
    sequences = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, 10**6, None],
        [model.byte_ids[0xC3], *word_ids],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(sequences)), "doc_id int, token_ids array<int>"
    )
    texts = [row["text"] for row in collect_sorted_by_id(decode_ids(encoded_df, model))]
    assert texts == ["", "", "word", "word ⁇  ⁇ ", "� word"]
