import pytest

import corpus_pipeline
from tests.helpers import make_df
from tests.llm.corpus import make_documents_df
from tests.llm.test_language import make_language_text

# Synthetic corpus with documents for each filtering stage to remove.
BENCHMARK_ITEM = make_language_text("south", -1, 25)
CLEAN_DOCS = {
    n: make_language_text("north" if n % 2 else "south", n, 80) for n in range(60)
}
LONG_DOCS = {70: make_language_text("south", 70, 150_000)}
TOXIC_DOCS = {
    n: f"{make_language_text('north', n, 80)} stupid idiot" for n in range(101, 121, 2)
}
NO_LANGUAGE_DOCS = {200: None, 201: "", 202: "12 34 ..."}
DUPLICATE_DOCS = {301: CLEAN_DOCS[1], 302: f"{CLEAN_DOCS[2]} la"}
CONTAMINATED_DOCS = {
    400: f"{make_language_text('south', 400, 50)} {BENCHMARK_ITEM.upper()}"
}
# This document's near duplicate has a smaller ID, but the toxicity filter drops it before deduplication.
NON_TOXIC_DUPLICATE_DOCS = {501: TOXIC_DOCS[101].removesuffix(" stupid idiot")}


def write_tables(spark, data_dir, texts):
    docs = make_documents_df(spark, [*texts.items(), *list(texts.items())[:3]])
    lang_expr = "CASE WHEN doc_id = 0 THEN NULL WHEN doc_id % 2 = 0 THEN 'south' ELSE 'north' END"
    docs.selectExpr("*", f"{lang_expr} AS lang").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in texts if doc_id % 3]
    make_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = make_df(
        spark, [(1, BENCHMARK_ITEM)] if texts else [], "item_id BIGINT, text STRING"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = (
        CLEAN_DOCS
        | LONG_DOCS
        | TOXIC_DOCS
        | NO_LANGUAGE_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | NON_TOXIC_DUPLICATE_DOCS
    )
    write_tables(spark, tmp_path, texts)
    docs, expected_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), set(texts)
    input_dtypes = docs.dtypes
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES,
        [TOXIC_DOCS, NO_LANGUAGE_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}],
    ):
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs, expected_ids = spark.read.parquet(
            f"{tmp_path}/{name}"
        ), expected_ids - set(dropped)
        assert {row.doc_id for row in docs.collect()} == expected_ids, name
    assert all(
        row.n_tokens == len(row.ids) == len(row.offsets) - 1 for row in docs.collect()
    )


@pytest.mark.parametrize(
    "texts, kept",
    [(CLEAN_DOCS | NO_LANGUAGE_DOCS | DUPLICATE_DOCS, CLEAN_DOCS), ({}, {})],
)
def test_run_writes_output_and_cleans_up_staging(
    spark, tmp_path, monkeypatch, texts, kept
):
    write_tables(spark, tmp_path, texts)
    monkeypatch.setattr(
        "reelmine.plans.staging._shared_folder", lambda _: f"{tmp_path}/shared"
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/output")
    assert sorted(row.doc_id for row in encoded.collect()) == sorted(kept)
    assert not list((tmp_path / "shared").iterdir())
