"""Toxicity scoring with a sparse linear model over hashed word n-grams and skip-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod

from stockwire.llm.documents import bounded_sample, select_texts_with_id, texts
from stockwire.llm.ftrl import SHARD_SCHEMA, Ftrl
from stockwire.llm.parcels import (
    PAYLOAD_SCHEMA,
    group_by_shard,
    pack_by_shard,
    unpack_payloads,
    get_shard_count,
    sum_by_key,
)
from stockwire.llm.words import (
    distinct,
    mix64,
    index_of,
    split_alphanumeric,
    split_text_batches,
    same_text_mask,
)
from stockwire.operators.staging import scratch_scope, stage

# Keep the hash space sparse so benign n-grams in long texts do not collide with toxic ones.
_HASH_BITS = 44
# Word pair distances: bigrams, and skip-grams that skip one or two words.
_NGRAM_DISTANCES = (1, 2, 3)
_BLOCK_BYTES = 2 << 20
_EXAMPLES_PER_SHARD = 2000
_MIN_FEATURES = 32
_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier that stores a bias and the hashed features with nonzero weights."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        optimizer: Ftrl = Ftrl(),
        max_examples: int = 32_000,
        examples_per_feature: int = 8,
    ) -> "ToxicityModel":
        """Train on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

        Uses the full text of a deterministic sample of at most `max_examples` labelled documents.
        Features far outnumber examples, so only one is selected per `examples_per_feature`
        examples, ranked by information gain. Null labels and ids are ignored. Duplicate texts
        count as one example, which is toxic if any copy is. With no examples, every score is 0.5.
        """
        with scratch_scope():
            valid_labels = (
                labels.select("doc_id", col("toxic").cast("int").alias("label"))
                .where("label IN (0, 1)")
                .join(docs.select("doc_id"), "doc_id", "semi")
            )
            examples = stage(
                select_texts_with_id(docs)
                .join(broadcast(bounded_sample(valid_labels, max_examples)), "doc_id")
                .groupBy("text")
                .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
            )
            num_examples, num_toxic = examples.selectExpr(
                "count(*)", "count_if(label = 1)"
            ).first()
            max_features = num_examples // examples_per_feature + _MIN_FEATURES
            selected_features = _select_informative_features(
                examples, num_examples, num_toxic, max_features
            )
            weights = optimizer.fit(
                stage(_encode_examples(examples, num_examples, selected_features)),
                len(selected_features) + 1,
            )
        nonzero_idx = np.flatnonzero(weights[1:])
        return cls(
            float(weights[0]), selected_features[nonzero_idx], weights[1:][nonzero_idx]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` in [0, 1] per row. Text with no words uses only the bias."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.bias, self.features, self.weights)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bias, features, weights = broadcast_model.value
            prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
            prefix_filter[features >> _HASH_BITS - _FILTER_BITS] = True
            for batch in split_text_batches(batches):
                text_idx, hashes = hash_features(batch["text"])
                is_candidate = prefix_filter[hashes >> _HASH_BITS - _FILTER_BITS]
                text_idx, feature_idx = _index_features(
                    text_idx[is_candidate], hashes[is_candidate], features
                )
                margins = bias + np.bincount(text_idx, weights[feature_idx], len(batch))
                scores = (1 + np.tanh(margins / 2)) / 2
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def hash_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (text indices, hashes) for every word, bigram and skip-gram in a text column."""
    words = split_alphanumeric(column)
    hashes, text_idx = words.hashes(), words.owners()
    index_parts, feature_parts = [text_idx], [hashes]
    for distance in _NGRAM_DISTANCES:
        same_text = same_text_mask(text_idx, distance + 1)
        index_parts.append(text_idx[distance:][same_text])
        feature_parts.append(
            (mix64(hashes[:-distance] + distance) ^ hashes[distance:])[same_text]
        )
    return np.concatenate(index_parts), (
        np.concatenate(feature_parts) >> 64 - _HASH_BITS
    ).view(np.int64)


def _deduplicate_features(
    text_idx: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(text_idx << _HASH_BITS | features), 1 << _HASH_BITS)


def _index_features(
    text_idx: np.ndarray, hashes: np.ndarray, known_features: np.ndarray
) -> tuple:
    """Return distinct (text index, feature index) pairs for hashes found in `known_features`."""
    feature_idx = index_of(known_features, hashes)
    return _deduplicate_features(
        text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]
    )


def _select_informative_features(
    examples: DataFrame, num_examples: int, num_toxic: int, max_features: int
) -> np.ndarray:
    """Select the top features by information gain among those in at least two examples."""
    num_shards = get_shard_count(examples)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, _BLOCK_BYTES):
            text_idx, features = _deduplicate_features(*hash_features(block["text"]))
            counts = sum_by_key(
                features, np.ones_like(text_idx), block["label"].to_numpy()[text_idx]
            )
            yield pack_by_shard(counts[0] % num_shards, *counts)

    def rank_features(payloads: pa.Table) -> pa.Table:
        counts = sum_by_key(*unpack_payloads(payloads, 3))
        features, doc_freq, toxic_freq = (column[counts[1] > 1] for column in counts)
        split_entropy = _total_entropy(toxic_freq, doc_freq) + _total_entropy(
            num_toxic - toxic_freq, num_examples - doc_freq
        )
        top_idx = np.argsort(split_entropy, kind="stable")[:max_features]
        return pa.table({"doubt": split_entropy[top_idx], "feature": features[top_idx]})

    counts = group_by_shard(examples.mapInArrow(count_features, PAYLOAD_SCHEMA))
    candidates = counts.applyInArrow(rank_features, "doubt double, feature long")
    return (
        candidates.orderBy("doubt", "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _total_entropy(num_toxic: np.ndarray, num_examples: np.ndarray) -> np.ndarray:
    """Return the binary label entropy multiplied by the number of examples."""
    total_term, *class_terms = (
        n * np.log(np.maximum(n, 1))
        for n in (num_examples, num_toxic, num_examples - num_toxic)
    )
    return total_term - sum(class_terms)


def _encode_examples(
    examples: DataFrame, num_examples: int, selected_features: np.ndarray
) -> DataFrame:
    """Encode examples as feature index lists starting with the bias, one row per shard."""

    def encode_shard(shard: pa.Table) -> pa.Table:
        shard, feature_lists = shard.sort_by("doc_id").combine_chunks(), []
        for block in split_text_batches(shard.to_batches(), _BLOCK_BYTES):
            text_idx, feature_idx = _index_features(
                *hash_features(block["text"]), selected_features
            )
            parts = np.split(
                feature_idx + 1, np.searchsorted(text_idx, np.arange(1, len(block)))
            )
            feature_lists += [np.append(0, part).astype(np.int32) for part in parts]
        columns = shard["label"].combine_chunks(), pa.array(feature_lists)
        list_columns = [
            pa.ListArray.from_arrays([0, len(shard)], column) for column in columns
        ]
        return pa.table(list_columns, ["labels", "features"])

    num_shards = num_examples // _EXAMPLES_PER_SHARD + 1
    sharded = examples.withColumn("shard", pmod(F.hash("doc_id"), num_shards))
    return (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(encode_shard, SHARD_SCHEMA)
    )
