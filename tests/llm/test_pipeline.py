"""Tests for the corpus pipeline."""

import corpus_pipeline
from stockwire.llm.queries import read_table, trusted_documents
from stockwire.operators.staging import stage
from tests.llm.corpus import collect_by_id, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_only_expected_documents(spark, sample):
    trusted_df = (
        trusted_documents(spark, sample)
        .where("lang = 'en' AND n_chars > 3000")
        .sort("doc_id")
    )
    texts = list(dict.fromkeys(row.text[300:1100] for row in trusted_df.take(12)))
    benchmark_text = (
        read_table(spark, sample, "benchmark").where("item_id = 2").first().text
    )
    # Synthetic bad records: low quality, null, exact duplicate, near duplicate and benchmark leak.
    bad_docs = {
        100: " ### ".join(texts[0].split()),
        101: None,
        102: texts[1].replace(" ", "\t"),
        103: f"{texts[2]} the",
        104: f"{texts.pop()} {benchmark_text}",
    }
    rows = [
        (*document, "en", None, None)
        for document in [*enumerate(texts), *bad_docs.items()]
    ]
    docs_df = table(spark, rows + rows[:1], DOCUMENT_SCHEMA)
    dropped_ids = {}
    columns = docs_df.columns
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        input_texts = collect_by_id(docs_df, "text")
        docs_df = stage(transform(spark, docs_df, sample))
        dropped_ids[name] = input_texts.keys() - collect_by_id(docs_df, "text")
    assert list(dropped_ids.values()) == [{100, 101}, {102}, {103}, {104}, set()]
    assert docs_df.where("n_tokens > 0").count() == len(texts)


def test_handles_empty_tables(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
