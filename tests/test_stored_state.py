"""Jobs over large groups keep their state in columns, not as checkpointed rows that take many times the room."""

from __future__ import annotations

from pathlib import Path

import pytest

from biblink.plans import collaboration
from biblink.session import checkpoint_root


@pytest.mark.parametrize("job", [
    
    collaboration.coauthor_components, collaboration.coauthor_triangle_count])
def test_no_rows_are_checkpointed(spark, job):
    columns = "pub_key string, title string, {} string, year string, authors array<string>"
    articles = spark.createDataFrame([("j/1", "Joins over streams", "J", "2001", ["Ann", "Bo", "Cy"])], columns.format("journal"))
    papers = spark.createDataFrame([("c/1", "Streams of joins", "VLDB", "2002", ["Ann", "Bo"]), ("c/2", "Sorting", "VLDB", "2003", ["Di"])],
                                   columns.format("booktitle"))

    def checkpoints() -> set[Path]:
        return set(Path(checkpoint_root(spark).removeprefix("file://")).rglob("rdd-*"))

    before = checkpoints()
    assert job(articles, papers).count() > 0
    assert checkpoints() == before
