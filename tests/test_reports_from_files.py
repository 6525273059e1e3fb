"""Ranking from text files, the text reports, and the venue map's check."""

from __future__ import annotations

import os

import pytest

from biblink.plans import bibliography, linkgraph

INPROC = "pub_key string, title string, booktitle string, year string, authors array<string>"


def _lines(path):
    found = []
    for part in sorted(p for p in os.listdir(path) if p.startswith("part-")):
        with open(os.path.join(path, part), encoding="utf-8") as file:
            found += file.read().splitlines()
    return found


def test_ranks_and_report_from_two_text_files(spark, scratch_dir):
    titles, links = ["Hub", "", "Leaf"], ["1: 2 3", "2:1", "3: 1 9"]
    for name, lines in (("titles", titles), ("links", links)):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    paths = [os.path.join(scratch_dir, name) for name in ("titles", "links", "ranks", "report")]
    got = {r.id: (r.title, r.rank) for r in linkgraph.rank_pages_from_files(spark, *paths, k=2).collect()}
    want = linkgraph.pagerank_fixed_iterations(
        spark.createDataFrame(list(enumerate(titles, 1)), "page_id bigint, title string"),
        spark.createDataFrame(list(enumerate(links, 1)), "line_no bigint, line string"))
    assert {i: rank for i, (_, rank) in got.items()} == pytest.approx({r.id: r.rank for r in want.collect()})
    assert {i: title for i, (title, _) in got.items()} == {1: "Hub", 2: "", 3: "Leaf", 9: None}
    assert sorted(line.split("\t")[0] for line in _lines(paths[2])) == ["1", "2", "3", "9"]
    assert [line.split("\t")[:2] for line in _lines(paths[3])] == [["1", "Hub"], ["2", ""]]


def test_top_authors_report_is_in_rank_order(spark, scratch_dir):
    papers = [(f"c/{i}", "t", "VLDB", "2000", names) for i, names in enumerate([["B"], ["B", "A"], ["C"]])]
    top = bibliography.top_authors_by_area(spark.createDataFrame(papers, INPROC))
    path = os.path.join(scratch_dir, "authors")
    bibliography.write_top_authors_report(top, path)
    assert _lines(path) == ["B\t2", "A\t1", "C\t1"]
