"""SentencePiece encoding and decoding of a corpus.

A corpus lexicon is built from the lattice. Its most frequent words are broadcast to avoid skew;
the rest are joined to the document shards that contain them.
"""

import json
from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_max,
    array_min,
    from_json,
    get,
    isnull,
    lit,
    make_valid_utf8,
    nvl,
    octet_length,
    pmod,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from stockwire.llm.lexicon import (
    BLOCK_BYTES,
    WordTable,
    is_frequent_word,
    build_lexicon,
)
from stockwire.llm.parcels import (
    PAYLOAD_SCHEMA,
    pack_rows_by_shard,
    get_shard_count,
    unpack_rows,
)
from stockwire.llm.pieces import TOKEN_ID_DTYPE, PieceModel
from stockwire.llm.word_breaks import WordBreaks
from stockwire.llm.words import Texts, distinct, split_text_batches
from stockwire.operators.staging import compact_partitions, stage_result

_RARE_WORDS_PER_SHARD = 200_000


def encode(
    docs: DataFrame, model: PieceModel, broadcast_words: int = 1 << 20
) -> DataFrame:
    """Set `token_ids` to each document's SentencePiece token ids, preserving other columns.

    Null or empty text has no tokens. Duplicate rows and rows with a null id are all encoded, and
    empty input gives empty output. At most `broadcast_words` words are broadcast; this limit does
    not affect the result.
    """
    spark, breaks = docs.sparkSession, model.breaks
    docs = docs.drop("token_ids")
    lexicon = stage_result(spark, lambda: build_lexicon(docs.select("text"), model))
    is_frequent = is_frequent_word(lexicon, broadcast_words)
    frequent_words = WordTable.of(lexicon.where(is_frequent).drop("count").toArrow())
    frequent_words, rare_words = spark.sparkContext.broadcast(
        tuple(frequent_words)
    ), lexicon.where(~is_frequent)
    rare_occurrences = rare_words.agg(F.sum("count")).first()[0] or 0
    num_shards = max(get_shard_count(docs), rare_occurrences // _RARE_WORDS_PER_SHARD)
    shard = pmod(F.hash("doc_id", octet_length("text")), lit(num_shards)).alias("shard")

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, BLOCK_BYTES):
            words, word_idx, bounds = breaks.split(block["text"])
            shard_ids = np.repeat(
                block["shard"].to_numpy().astype(np.int64), np.diff(bounds)
            )
            is_rare = np.array(WordTable(*frequent_words.value).ids(words).is_null())[
                word_idx
            ]
            shard_ids, word_idx = np.divmod(
                distinct(shard_ids[is_rare] << 32 | word_idx[is_rare]), 1 << 32
            )
            yield pa.record_batch(
                {"shard": shard_ids.astype(np.int32), "word": words.take(word_idx)}
            )

    def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["row"])
            yield from pack_rows_by_shard(batch["shard"].to_numpy(), rows)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare_lookup = {}
        for batch in batches:
            rare_lookup.update(zip(batch["word"].to_pylist(), batch["ids"].to_pylist()))
            for block in split_text_batches(
                _unpack_batches(batch["parcel"].drop_null()), BLOCK_BYTES
            ):
                ids = _encode_texts(
                    block["text"], breaks, WordTable(*frequent_words.value), rare_lookup
                )
                yield block.append_column("token_ids", ids)

    lookup_keys = docs.select(shard, "text").mapInArrow(
        extract_rare_words, "shard int, word string"
    )
    packed_docs = docs.select(shard, struct("*").alias("row")).mapInArrow(
        pack_documents, PAYLOAD_SCHEMA
    )
    schema = StructType(list(docs.schema)).add("token_ids", ArrayType(IntegerType()))
    return compact_partitions(
        lookup_keys.join(rare_words.drop("count"), "word")
        .unionByName(packed_docs, allowMissingColumns=True)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(isnull("word"))
        .mapInArrow(encode_partition, schema)
    )


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text.

    The result matches the original text, except that a literal space marker becomes a space.
    Control ids produce no output, and invalid byte sequences become the replacement character.
    Returns null if the array is null or contains a null or out-of-range id.
    """
    surfaces_json = json.dumps(
        [b64encode(surface).decode() for surface in model.surfaces]
    )
    surfaces = from_json(lit(surfaces_json), "array<binary>").cast("array<string>")
    raw_text = array_join(
        transform(token_ids, lambda token_id: get(surfaces, token_id)), ""
    )

    # Strip the leading space that encoding added before the first piece.
    control_ids = [
        token_id for token_id, surface in enumerate(model.surfaces) if not surface
    ]
    visible_ids = when(
        get(token_ids, 0).isin(control_ids), array_except(token_ids, lit(control_ids))
    )
    first_id = get(visible_ids.otherwise(token_ids), 0)
    starts_word = substring(lit(model.opens_word.tobytes()), first_id + 1, 1) == lit(
        b"\1"
    )
    text = substr(raw_text.cast("binary"), when(starts_word, 2).otherwise(1)).cast(
        "string"
    )

    min_id, max_id = (
        nvl(agg_fn(token_ids), lit(0)) for agg_fn in (array_min, array_max)
    )
    has_no_null = array_contains(token_ids, -1).isNotNull()
    is_valid = has_no_null & (min_id >= 0) & (max_id < len(model.surfaces))
    return when(is_valid, make_valid_utf8(text))


def _unpack_batches(payloads: pa.Array) -> Iterator[pa.RecordBatch]:
    """Unpack payloads, combining small ones so each word is looked up once per combined batch."""
    for batch in split_text_batches(
        [pa.record_batch({"text": payloads})], BLOCK_BYTES // 4
    ):
        yield pa.concat_batches([unpack_rows(payload) for payload in batch["text"]])


def _encode_texts(
    column: pa.Array, breaks: WordBreaks, frequent_words: WordTable, rare_lookup: dict
) -> pa.Array:
    words, word_idx, bounds = breaks.split(column)
    is_rare = (ids := frequent_words.ids(words)).is_null()
    rare_ids = pa.array(
        [rare_lookup[word] for word in words.filter(is_rare).to_pylist()], pa.binary()
    )
    data, byte_offsets = Texts.of(
        pc.replace_with_mask(ids, is_rare, rare_ids).take(word_idx)
    )
    offsets = byte_offsets[bounds] // TOKEN_ID_DTYPE.itemsize
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(data, TOKEN_ID_DTYPE).astype(np.int32)
    )
