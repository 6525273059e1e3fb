"""Author jobs without a SQL statement, checked against plain-Python versions of their rules."""

from __future__ import annotations

import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from biblink.functions.columns import AREA_VENUES
from biblink.plans import bibliography, collaboration
from biblink.sources import tables
from tests.conftest import data_dir

FOLDERS = ["odd", "sf0.001"]
VENUE_AREA = {v: a for a, vs in AREA_VENUES.items() for v in vs}


def _rows(folder: str, table: str, cols: list[str]):
    return pq.read_table(f"{data_dir(folder)}/{table}.parquet", columns=cols).to_pylist()


def _names(authors):
    return [n for n in (authors or []) if n]


def _decade(year):
    if year is None or not re.fullmatch(r"[+-]?[0-9]+", year):
        return 0
    y = int(year)
    if not -(2 ** 31) <= y < 2 ** 31:
        return 0
    return y - int(y - int(y / 10) * 10)  # remainder with the sign of y


@pytest.mark.parametrize("folder", FOLDERS)
def test_authors_outside_area(spark, folder):
    papers = [(r["year"], r["authors"]) for t in ("articles", "inproceedings")
              for r in _rows(folder, t, ["year", "authors"])]
    pairs = set()
    for year, authors in papers:
        n = _names(authors)
        d = _decade(year)
        pairs.update((d, n[i], n[j]) for i in range(len(n)) for j in range(i + 1, len(n)))
    degree = {}
    for d, a, b in pairs:
        degree[(d, a)] = degree.get((d, a), 0) + 1
        degree[(d, b)] = degree.get((d, b), 0) + 1
    members = {}
    for r in _rows(folder, "inproceedings", ["booktitle", "authors"]):
        area = VENUE_AREA.get(r["booktitle"])
        if area:
            members.setdefault(area, set()).update(_names(r["authors"]))
    want = {(d, area, a): deg for (d, a), deg in degree.items() if 1950 <= d <= 2010
            for area in AREA_VENUES if a not in members.get(area, set())}
    d = data_dir(folder)
    got = collaboration.authors_outside_area(tables.articles(spark, d), tables.inproceedings(spark, d))
    assert got.columns == ["decade", "area", "author", "degree"]
    assert {(r.decade, r.area, r.author): r.degree for r in got.collect()} == want


def _norm_name(n: str) -> str:
    t = unicodedata.normalize("NFKC", n)
    t = re.sub(r"\s+", " ", t).strip(" ").lower()
    return re.sub(r" [0-9]{4}\Z", "", t)


@pytest.mark.parametrize("folder", FOLDERS)
def test_author_name_variants(spark, folder):
    occurrences = {}
    for t in ("articles", "inproceedings"):
        for r in _rows(folder, t, ["authors"]):
            for n in _names(r["authors"]):
                occurrences[n] = occurrences.get(n, 0) + 1
    groups = {}
    for n, c in occurrences.items():
        g = groups.setdefault(_norm_name(n), [[], 0])
        g[0].append(n)
        g[1] += c
    want = {k: (sorted(v, key=lambda s: s.encode("utf-8")), len(v), c)
            for k, (v, c) in groups.items() if len(v) >= 2}
    d = data_dir(folder)
    got = bibliography.author_name_variants(tables.articles(spark, d), tables.inproceedings(spark, d))
    assert got.columns == ["norm_name", "variants", "n_variants", "n_occurrences"]
    assert {r.norm_name: (r.variants, r.n_variants, r.n_occurrences) for r in got.collect()} == want
