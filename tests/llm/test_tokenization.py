"""Tests that SentencePiece encoding and decoding match the sentencepiece package."""

import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from stockwire.llm.lattice import segment_words
from stockwire.llm.pieces import load_model
from stockwire.llm.queries import document_tokens, read_table
from stockwire.llm.tokenization import decode, encode
from stockwire.operators.staging import stage
from tests.llm.corpus import (
    collect_by_id,
    create_documents,
    get_physical_plan,
    random_text,
)

NORMAL, UNKNOWN, BYTE = 1, 2, 6


def build_unigram_model(scores: dict[str, float], byte_fallback: bool = True) -> bytes:
    """Serialize a unigram model with synthetic scores, encoding each protobuf field manually."""

    def encode_field(number: int, payload: bytes) -> bytes:
        return bytes([number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    entries = [encode_piece("<unk>", 0, UNKNOWN)]
    entries += [
        encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)
    ]
    entries += [encode_piece(piece, score, NORMAL) for piece, score in scores.items()]
    trainer_spec = bytes([0x98, 0x02, byte_fallback])
    normalizer_spec = bytes([0x20, 0])
    return b"".join(
        [*entries, encode_field(2, trainer_spec), encode_field(3, normalizer_spec)]
    )


def random_texts(alphabet: list[str] | str, count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(count)]


def assert_matches_reference_tokenizer(spark, texts, model, **options):
    reference = SentencePieceProcessor(model_proto=model.serialised)
    encoded = encode(create_documents(spark, enumerate(texts)), model, **options)
    actual = encoded.withColumn("decoded", decode(col("token_ids"), model))
    expected = (reference.encode(text or "") for text in texts)
    assert collect_by_id(actual, "token_ids", "decoded") == {
        doc_id: (ids, reference.decode(ids)) for doc_id, ids in enumerate(expected)
    }


def test_sample_documents_match_reference(spark, sample):
    reference = SentencePieceProcessor(model_proto=load_model().serialised)
    texts = collect_by_id(read_table(spark, sample, "documents"), "text")
    expected = {
        doc_id: (reference.encode(text), True) for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(document_tokens(spark, sample), "token_ids", "round_trip")
        == expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("broadcast_words", [0, 200])
def test_edge_case_texts_with_few_or_no_broadcast_words(spark, broadcast_words):
    alphabet = [*"aaelnst   ..==-\n\r\t09▁é漢🦩\x00", "the", "ing", "<s>", "<0x41>"]
    runs = [
        char * count + "x" for char in " a=" for count in (*range(40), 255, 256, 257)
    ]
    texts = [
        None,
        "",
        " ",
        "ab" * 200_000,
        random_text(1, 100_000),
        *runs,
        *random_texts(alphabet, 1500),
    ]
    assert_matches_reference_tokenizer(
        spark, texts, load_model(), broadcast_words=broadcast_words
    )


def test_small_corpus_is_written_as_single_file(spark, tmp_path):
    docs = stage(
        create_documents(
            spark, {doc_id: random_text(doc_id, 5) for doc_id in range(100)}
        )
    )
    encode(docs, load_model()).write.parquet(output_dir := str(tmp_path / "tokens"))
    output_df = spark.read.parquet(output_dir)
    assert (output_df.count(), len(output_df.inputFiles())) == (100, 1)


def test_word_splitting_is_independent_of_adjacent_rows():
    def split_words(texts: list[str]) -> list[str]:
        words, indices, _ = splitter.split(pa.array(texts))
        return words.take(indices).to_pylist()

    splitter = load_model().breaks
    rng = random.Random(3)
    alphabet = "abdeilnorstTÓé .,:()=\n"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(5000)]
    assert split_words(texts) == [
        word for text in texts for word in split_words([text])
    ]


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    rng = random.Random(2)
    pieces = ["▁", "a", "b", "▁a", "▁ab", "abc", "bca", "cc", "acb", "▁ccb"]
    (tmp_path / "model").write_bytes(
        build_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    )
    # Exclude "ccc" because it has two equally likely segmentations.
    texts = [text for text in random_texts("aabbc dé", 300) if "ccc" not in text]
    assert_matches_reference_tokenizer(
        spark, texts, load_model(str(tmp_path / "model"))
    )


def test_model_without_byte_fallback_is_rejected(tmp_path):
    (tmp_path / "model").write_bytes(
        build_unigram_model({"a": -1.5}, byte_fallback=False)
    )
    with pytest.raises(ValueError, match="byte fallback"):
        load_model(str(tmp_path / "model"))


def test_lattice_uses_broadcast_join_without_python_udfs_or_extra_shuffles(spark):
    words = spark.range(9).selectExpr("concat(' word', id) AS word").repartition("word")
    plan = get_physical_plan(segment_words(words, load_model()))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_decodes_edge_case_token_ids(spark):
    id_lists = [[1, 22557, 2], [200], [], None, [32_000], [-1], [None]]
    df = spark.createDataFrame(enumerate(id_lists), "at int, ids array<int>")
    texts = collect_by_id(
        df.withColumn("text", decode(col("ids"), load_model())), "text"
    )
    assert texts == dict(enumerate(["Hello", "\ufffd", "", None, None, None, None]))


def test_duplicate_rows_null_ids_and_empty_input(spark):
    docs = create_documents(spark, [(1, "Hello"), (1, "Hello"), (None, "Hello")])
    encoded = encode(docs.withColumn("token_ids", lit("old")), load_model())
    assert encoded.columns == [*docs.columns, "token_ids"]
    assert [row.token_ids for row in encoded.collect()] == [[22557]] * 3
    assert encode(create_documents(spark, {}), load_model()).isEmpty()
