"""Tests for the corpus job CLI."""

from tickloom.llm.__main__ import main


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["nearest_embeddings", sample_dir, str(tmp_path / "hits")], spark)
    assert spark.read.parquet(str(tmp_path / "hits")).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
