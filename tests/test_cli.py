"""The command-line jobs run end to end and publish readable tables."""

import os
import shutil

from cinerank import cli
from cinerank.sources import snapshots


def test_batch_jobs(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["import", "--tables", tiny_dir, "--out", out])
    cli.main(["statistics", "--tables", tiny_dir, "--out", out])
    cli.main(["refresh-statistics", "--tables", tiny_dir, "--out", out])
    cli.main(["forget-users", "--tables", tiny_dir, "--source", f"{tiny_dir}/history_requests.parquet", "--out", f"{out}/kept"])
    assert 0 < snapshots.read_together(spark, f"{out}/kept", "users").count() < spark.read.parquet(f"{tiny_dir}/users.parquet").count()
    cli.main(["index", "--tables", tiny_dir, "--out", out])
    for name in ("rating_counts", "monthly_rating_counts", "average_scores", "genre_top_movies"):
        assert snapshots.read_together(spark, f"{out}/statistics", name).count() > 0, name
    assert snapshots.read_together(spark, f"{out}/import", "catalog").count() > 0
    assert snapshots.latest_version(spark, f"{out}/postings") is not None
    lines = spark.read.parquet(f"{tiny_dir}/import_lines.parquet").count()
    parts = sum(snapshots.read_together(spark, f"{out}/import", n).count() for n in ("movies", "ratings", "tags", "rejects"))
    assert parts == lines
