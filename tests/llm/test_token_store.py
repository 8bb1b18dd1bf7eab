import json
from itertools import accumulate, product
from pathlib import Path

import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from reelmine.llm.token_store import read_tokens, write_tokens
from tests.helpers import assert_rows, list_part_files
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    make_documents_df,
    make_text,
    make_fuzz_texts,
    get_tokenizer_path,
)


def expected_store(rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]


@pytest.mark.parametrize("tokenizer_file", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_stored_ids_match_reference_tokenizer(
    spark, tmp_path, any_corpus_size, tokenizer_file
):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_fuzz_texts(1, 1_500),
        make_text(1, 100_000),
        "a" * 50_000,
    ]
    texts += map("".join, product(["\n", " ", "a", ".", "'s"], repeat=4))
    rows = [(None, "no id"), *((7 * i - 50, text) for i, text in enumerate(texts))]
    write_tokens(
        make_documents_df(spark, rows[::-1]), str(tmp_path), tokenizer_file, end_id=2
    )
    assert_rows(read_tokens(spark, str(tmp_path)), expected_store(rows, tokenizer_file))
    doc_ids_per_file = [
        orc.read_table(file)["doc_id"] for file in list_part_files(tmp_path / "tokens")
    ]
    assert [doc_id for ids in doc_ids_per_file for doc_id in ids.to_pylist()] == [
        row[0] for row in rows
    ]


def test_custom_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["normalizer"] = {"type": "Prepend", "prepend": "> "}
    (tmp_path / "quoting.json").write_text(json.dumps(config))
    rows = list(enumerate(EDGE_CASE_TEXTS))
    tokenizer_file = f"{tmp_path}/quoting.json"
    store_path = f"{tmp_path}/store"
    write_tokens(make_documents_df(spark, rows), store_path, tokenizer_file, end_id=2)
    assert_rows(read_tokens(spark, store_path), expected_store(rows, tokenizer_file))


@pytest.mark.parametrize("rows", [[], [(4, "twice"), (4, "twice")]])
def test_empty_input_and_duplicate_rows(spark, tmp_path, rows):
    write_tokens(
        make_documents_df(spark, rows), str(tmp_path), BYTE_TOKENIZER, end_id=2
    )
    assert_rows(read_tokens(spark, str(tmp_path)), expected_store(rows, BYTE_TOKENIZER))


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_stripes_are_read_in_parallel_and_skipped_by_metadata(spark, tmp_path):
    rows = [(2 * i, make_text(i, 40)) for i in range(6_000)]
    docs_df = make_documents_df(spark, rows)
    write_tokens(
        docs_df,
        str(tmp_path),
        BYTE_TOKENIZER,
        2,
        50_000,
        index_rows=1000,
        bloom_error=1e-4,
    )
    files = list_part_files(tmp_path / "tokens")
    assert sum(orc.ORCFile(file).nstripes for file in files) > len(files)

    read_session = spark.newSession()
    read_session.conf.set("spark.sql.adaptive.enabled", "false")
    read_session.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    full_df = read_tokens(read_session, str(tmp_path))
    assert full_df.selectExpr("spark_partition_id()").distinct().count() > len(files)
    filtered_df = read_tokens(read_session, str(tmp_path), doc_ids=[5_000])
    assert 0 < count_scanned_rows(filtered_df) <= 1000
    assert_rows(filtered_df, [expected_store(rows, BYTE_TOKENIZER)[2_500]])
    # This odd ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert (
        count_scanned_rows(read_tokens(read_session, str(tmp_path), doc_ids=[5_001]))
        == 0
    )
