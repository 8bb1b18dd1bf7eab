"""Disk usage during streaming ALS scoring."""

from reelmine.queries import streams
from tests.helpers import (
    PAIRS_SCHEMA,
    RATINGS_SCHEMA,
    SAMPLE_RATINGS,
    make_df,
    read_table_columns,
)


def test_stream_scoring_keeps_only_model_on_disk(spark, tmp_path, monkeypatch):
    original_catch_up = streams._catch_up
    stored_columns = []

    def spy_catch_up(*args):
        stored_columns.extend(read_table_columns(tmp_path / "shared"))
        return original_catch_up(*args)

    monkeypatch.setattr(
        "reelmine.plans.staging._shared_folder", lambda _: f"{tmp_path}/shared"
    )
    monkeypatch.setattr(streams, "_catch_up", spy_catch_up)
    make_df(spark, SAMPLE_RATINGS, RATINGS_SCHEMA).write.parquet(
        f"{tmp_path}/ratings.parquet"
    )
    make_df(spark, [(1, 200)], PAIRS_SCHEMA).write.parquet(
        f"{tmp_path}/heldout_pairs.parquet"
    )
    responses = streams.stream_als_scoring(spark, str(tmp_path)).collect()
    assert [row[:4] for row in responses] == [(1, 200, 1, True)]
    assert stored_columns == [["kind", "id", "factors"]]
