from importlib.resources import files
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from reelmine.llm.pieces import decode_pieces, encode_pieces, round_trip
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SENTENCEPIECE_MODEL,
    make_documents_df,
    make_text,
    make_fuzz_texts,
    get_tokenizer_path,
)


def encode_length_delimited_field(field_number, payload):
    length_varint = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)] + [
        len(payload) >> 21
    ]
    return bytes([field_number << 3 | 2, *length_varint]) + payload


@pytest.fixture(
    scope="module", params=["published", "folding", "folding_with_unknowns"]
)
def model_file(request, tmp_path_factory):
    """Return a path to the published model or a variant using SentencePiece's precompiled normalisation map."""
    model_proto = Path(get_tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes()
    if request.param != "published":
        charsmap = (
            files("sentencepiece") / "package_data" / "nmt_nfkc_cf.bin"
        ).read_bytes()
        collapse_whitespace = b"\x20\x01"
        model_proto += encode_length_delimited_field(
            3, encode_length_delimited_field(2, charsmap) + collapse_whitespace
        )
    if request.param == "folding_with_unknowns":
        byte_type = b"\x18\x06"
        control_type = b"\x18\x03"
        user_defined_type = b"\x18\x04"
        zero_score = b">\x15\0\0\0\0"
        no_byte_fallback = b"\x98\x02\x00"
        model_proto = model_proto.replace(
            zero_score + byte_type, zero_score + control_type
        )
        model_proto += encode_length_delimited_field(2, no_byte_fallback)
        model_proto += encode_length_delimited_field(
            1, encode_length_delimited_field(1, b"DONE") + user_defined_type
        )
    path = tmp_path_factory.mktemp("models") / "variant.model"
    path.write_bytes(model_proto)
    return str(path)


def test_ids_offsets_and_decoding_match_sentencepiece(
    spark, any_corpus_size, model_file
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *make_fuzz_texts(4, 1_500),
        make_text(4, 20_000),
        "a" * 30_000,
    ]
    processor = SentencePieceProcessor(model_file=model_file)
    docs = make_documents_df(spark, enumerate(texts))
    encoded = docs.select("text", encode_pieces("text", model_file).alias("pieces"))
    rows = encoded.select(
        "text", "pieces.*", decode_pieces("pieces.ids", model_file)
    ).collect()
    assert len(rows) == len(texts)
    for text, ids, offsets, decoded in rows:
        expected = processor.encode_as_offset_mapping(text or "", return_bytes=True)
        assert ids == [processor.bos_id(), *expected["ids"], processor.eos_id()], ascii(
            text
        )
        assert list(zip(offsets[1:-2], offsets[2:])) == expected["offsets"], ascii(text)
        assert offsets[0] == offsets[1] and offsets[-2] == offsets[-1]
        assert decoded == processor.decode(ids)


def test_offsets_index_into_original_bytes(spark):
    pieces = encode_pieces("text", SENTENCEPIECE_MODEL, add_bos=False, add_eos=False)
    [((ids, offsets),)] = (
        make_documents_df(spark, [(1, "Grüße aus Köln")]).select(pieces).collect()
    )
    processor = SentencePieceProcessor(get_tokenizer_path(SENTENCEPIECE_MODEL))
    raw = "Grüße aus Köln".encode()
    spans = [
        raw[start:end].decode().strip() for start, end in zip(offsets, offsets[1:])
    ]
    assert spans == [piece.strip("▁") for piece in processor.id_to_piece(ids)]


def test_round_trip_returns_packed_ids_and_decoded_text(spark):
    processor = SentencePieceProcessor(get_tokenizer_path(SENTENCEPIECE_MODEL))
    docs = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    for text, result in docs.select(
        "text", round_trip("text", SENTENCEPIECE_MODEL)
    ).collect():
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        assert result.packed_ids == b"".join(
            piece_id.to_bytes(4, "little") for piece_id in ids
        )
        assert result.decoded == processor.decode(ids)
    assert_rows(
        make_documents_df(spark, []).select(round_trip("text", SENTENCEPIECE_MODEL)), []
    )


def test_decodes_null_and_out_of_vocabulary_ids(spark):
    id_lists = make_df(
        spark, [(None,), ([],), ([1, None, 99_999, 2],)], "ids ARRAY<INT>"
    )
    decoded = id_lists.select(decode_pieces("ids", SENTENCEPIECE_MODEL))
    assert_rows(decoded, [(None,), ("",), (" ⁇  ⁇ ",)])
