"""Tests for FTRL-proximal and the toxicity model. All insults are synthetic test data."""

import os

import numpy as np
import pytest

from stockwire.llm.ftrl import Ftrl
from stockwire.llm.queries import read_table, toxicity_scores
from stockwire.llm.toxicity import ToxicityModel
from tests.llm.corpus import collect_by_id, create_documents, random_text, table
from tests.support import collect_sorted

LABEL_SCHEMA = "doc_id long, toxic int"


def test_two_ftrl_steps_match_hand_computed_values():
    optimizer = Ftrl(alpha=1, beta=1, l1=0.2, l2=0.5)
    state = optimizer.step(np.zeros((2, 1)), 1, label=1, importance=1)
    assert state.ravel().tolist() == [-0.5, 0.25]
    assert optimizer.weights(state, 1) == pytest.approx([0.15])
    assert optimizer.weights(state, 3) == [0]
    state = optimizer.step(state, 1, label=0, importance=1)
    assert state.ravel() == pytest.approx([0.00232, 0.53883], abs=1e-5)


def test_held_out_accuracy(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scores = toxicity_scores(spark, data_dir).where("held_out")
    labelled_scores = scores.join(read_table(spark, data_dir, "labels"), "doc_id")
    positive_rates = collect_by_id(
        labelled_scores.groupBy("toxic").avg("predicted"), "avg(predicted)"
    )
    assert positive_rates[1] > 0.85
    assert positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    flip_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels = read_table(spark, sample, "labels").selectExpr("doc_id", flip_expr)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, sample, "documents")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    scores = [
        collect_by_id(toxicity_scores(spark, data_dir), "score")
        for data_dir in (sample, str(tmp_path))
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_learns_skip_gram_with_sparse_weights(spark):
    phrases = ("turnip {} you", "you {} turnip")
    texts = {
        i: f"{random_text(i, 9)} {phrases[i % 2].format(f'a{i}')} b{i}"
        for i in range(200)
    }
    labels = table(spark, [(i, i % 2) for i in range(150)], LABEL_SCHEMA)
    model = ToxicityModel.train(create_documents(spark, texts), labels)
    scores = collect_by_id(model.score(create_documents(spark, texts)), "score")
    assert all((scores[i] > 0.7) == i % 2 for i in range(150, 200))
    assert len(model.weights) < 10


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "turnip"),
        (3, "turnip"),
        (4, f"{random_text(1, 200_000)} turnip"),
    ]
    docs = create_documents(spark, [*rows, (None, "Turnip!")])
    labels = [(1, 0), (2, None), (3, 0), (3, 1), (4, 1), (None, 1), (99, 1)]
    scores = collect_sorted(
        ToxicityModel.train(docs, table(spark, labels, LABEL_SCHEMA)).score(docs)
    )
    assert [score > 0.7 for _, score in scores] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]


def test_empty_training_set(spark):
    model = ToxicityModel.train(
        create_documents(spark, {}), table(spark, [], LABEL_SCHEMA)
    )
    assert collect_sorted(model.score(create_documents(spark, {1: "anything"}))) == [
        (1, 0.5)
    ]
    assert model.score(create_documents(spark, {})).isEmpty()
