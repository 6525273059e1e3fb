"""Whole XML dump files read in parallel blocks, one row for each record of the wanted kinds.

A block can begin anywhere: within a record, a comment or a CDATA section.  So a
first pass notes for every block what it makes of each possible beginning.
Chained in file order, these notes tell where every block really begins, and a
second pass cuts the records.  One that runs over several blocks is put together
from its parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblink.operators.store import stored

#: What ends each section in which tags mean nothing.
_ENDS = {"comment": "-->", "cdata": "]]>", "instruction": "?>"}
_STARTS = {"<!--": "comment", "<![CDATA[": "cdata", "<?": "instruction"}
_MODES = ("text", *_ENDS)

#: Files are cut into lines here; nearly every element has a closing tag.
_CUT = "</"

_TAG = re.compile(r"""<[^\s<>/]++(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+>""")
_DOCTYPE = re.compile(r"""<!DOCTYPE(?:[^\[>"']++|"[^"]*+"|'[^']*+')*+(?:\[(?:<!--.*?-->|"[^"]*+"|'[^']*+'|[^\]"'])*+\]\s*+)?+>""", re.DOTALL)

#: The record is not known: it is the one that was open where the block begins, if any.
_INHERITED = "?"


class RecordCutter:
    """Cuts the elements of some kinds out of XML text that comes in pieces.

    Comments and processing instructions are left out and CDATA becomes escaped
    text, so a closing tag inside them ends nothing here or later on.
    """

    def __init__(self, kinds: tuple[str, ...], mode: str = "text", kind: str | None = None, keep: bool = True) -> None:
        names = "|".join(map(re.escape, kinds))
        self.event = re.compile(rf"<!--|<!\[CDATA\[|<\?|<!DOCTYPE|<({names})(?=[\s/>])|</({names})\s*+>")
        self.mode, self.kind, self.keep = mode, kind, keep
        self.parts: list[str] = []
        self.rest = ""

    def state(self) -> tuple[str, str | None, str]:
        return self.mode, self.kind, self.rest

    def _take(self, text: str) -> None:
        if self.keep and self.kind and text:
            self.parts.append(text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;") if self.mode == "cdata" else text)

    def feed(self, text: str, last: bool = False) -> Iterator[str]:
        """The records that this text completes."""
        text, at, self.rest = self.rest + text, 0, ""
        while at < len(text):
            if self.mode != "text":
                end = _ENDS[self.mode]
                stop = text.find(end, at)
                if stop < 0:
                    stop = len(text) if last else max(at, len(text) - len(end) + 1)
                    if self.mode == "cdata":
                        self._take(text[at:stop])
                    self.rest = text[stop:]
                    return
                if self.mode == "cdata":
                    self._take(text[at:stop])
                self.mode, at = "text", stop + len(end)
                continue
            found = self.event.search(text, at)
            if not found:
                # A tag may go on in the next piece.
                stop = text.rfind("<", at)
                stop = len(text) if last or stop < 0 or ">" in text[stop:] else stop
                self._take(text[at:stop])
                self.rest = text[stop:]
                return
            start, opened, closed = found.start(), found[1], found[2]
            if found[0] in _STARTS:
                self._take(text[at:start])
                self.mode, at = _STARTS[found[0]], found.end()
            elif closed:
                at, before = found.end(), at
                self._take(text[before:at])
                if self.kind in (closed, _INHERITED):
                    if self.keep:
                        yield "".join(self.parts)
                    self.kind, self.parts = None, []
            else:
                tag = (_TAG if opened else _DOCTYPE).match(text, start)
                if not tag and not last and ("<" not in text[found.end():] if opened else len(text) - start < 1 << 20):
                    self._take(text[at:start])
                    self.rest = text[start:]
                    return
                end = tag.end() if tag else found.end()
                if opened and self.kind in (None, _INHERITED):
                    self.kind, self.parts, at = opened, [], start
                self._take(text[at:end])
                if opened == self.kind and tag and tag[0].endswith("/>"):
                    if self.keep:
                        yield "".join(self.parts)
                    self.kind, self.parts = None, []
                at = end


def _blocks(batches: Iterator[pa.RecordBatch], encoding: str) -> Iterator[tuple[tuple[int, int], str, bool]]:
    """File, block start and text, piece by piece, with a flag at the end of every block."""
    block = None
    for batch in batches:
        files, starts, lines = (c.to_pylist() for c in batch.columns)
        first = 0
        for i in range(1, len(lines) + 1):
            if i == len(lines) or (files[i], starts[i]) != (files[first], starts[first]):
                now = files[first], starts[first]
                if block is not None and now != block:
                    yield block, "", True
                # The cut before a line is in no line; only a file's first line has none.
                text = _CUT.encode().join(lines[first:i])
                yield now, (text if now != block and now[1] == 0 else _CUT.encode() + text).decode(encoding), False
                block, first = now, i
    if block is not None:
        yield block, "", True


def read_dump_file(spark: SparkSession, path: str, kinds: tuple[str, ...], encoding: str = "UTF-8") -> DataFrame:
    """``record_id, xml`` of every element of these kinds in an XML file or folder of files.

    ``record_id`` rises in file order.  Any well-formed file will do: attributes
    in either quotes or on lines of their own, comments, CDATA sections, many
    records on a line.  A record that never ends is returned as it stands.
    ``encoding`` must write ASCII characters as ASCII does.
    """
    lines = spark.read.text(path, lineSep=_CUT).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line"))

    def notes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun = lambda: [RecordCutter(kinds, mode, _INHERITED, keep=False) for mode in _MODES]
        cutters = begun()
        for (file, start), text, last in _blocks(batches, encoding):
            for i, cutter in enumerate(cutters):
                if cutter not in cutters[:i]:
                    list(cutter.feed(text, last))
            for i, cutter in enumerate(cutters):  # beginnings that no longer differ go on as one
                cutters[i] = next(c for c in cutters if c.state() == cutter.state())
            if last:
                yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "modes": [c.mode for c in cutters], "kinds": [c.kind for c in cutters]}])
                cutters = begun()

    # One short row for each block.
    found = lines.mapInArrow(notes, "file bigint, start bigint, modes array<string>, kinds array<string>").collect()
    begins, file, mode, kind, owner = {}, None, "text", None, None
    for number, block in enumerate(sorted(found, key=lambda b: (b.file, b.start))):
        if block.file != file:
            file, mode, kind, owner = block.file, "text", None, None
        begins[block.file, block.start] = number, mode, kind, owner
        i = _MODES.index(mode)
        if block.kinds[i] != _INHERITED:
            kind, owner = block.kinds[i], number
        mode = block.modes[i]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, rows = None, []
        for block, text, last in _blocks(batches, encoding):
            number, mode, kind, owner = begins[block]
            if cutter is None:
                cutter, n, parent = RecordCutter(kinds, mode, kind), 0, owner if kind else None
            for xml in cutter.feed(text, last):
                rows.append({"record_id": None if parent is not None else (number << 32) + n, "owner": parent, "part": number, "xml": xml})
                n, parent = n + 1, None
            if last:
                if cutter.kind:  # goes on in the next block
                    rows.append({"record_id": None if parent is not None else (number << 32) + n,
                                 "owner": number if parent is None else parent, "part": number, "xml": "".join(cutter.parts)})
                cutter = None
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []

    schema = pa.schema([("record_id", pa.int64()), ("owner", pa.int64()), ("part", pa.int64()), ("xml", pa.string())])
    cut = stored(lines.mapInArrow(records, "record_id bigint, owner bigint, part bigint, xml string"), "dump-records")
    joined = cut.where("owner is not null").groupBy("owner").agg(
        F.min("record_id").alias("record_id"), F.array_join(F.sort_array(F.collect_list(F.struct("part", "xml")))["xml"], "").alias("xml"))
    return cut.where("owner is null").select("record_id", "xml").unionByName(joined.select("record_id", "xml"))
