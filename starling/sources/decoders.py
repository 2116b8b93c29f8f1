"""Per-file decoders for whole-file formats (spreadsheet, web page, pickle).

These are small helpers run inside Spark tasks by
:mod:`starling.sources.feeds`; each reads one open file and gives its rows as
pandas frames of Python values, a few thousand rows at a time, so a file may be
larger than the task's memory.  Only a pickled frame is one object and is loaded
whole.  Only the standard library is used (``zipfile``, ``xml.etree``,
``html.parser``), plus pandas for pickled frames.
"""

from __future__ import annotations

import codecs
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from html import unescape
from html.parser import HTMLParser
from itertools import islice
from xml.etree import ElementTree

import pandas as pd

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


#: Rows in one frame, and bytes read at once.
PART_ROWS, CHUNK_BYTES = 10_000, 1 << 20


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number(text: str):
    value = float(text)
    return int(value) if value.is_integer() and re.fullmatch(r"-?[0-9]+(\.0*)?", text) else value


def decoded_text(file, encoding: str = "utf-8") -> Iterator[str]:
    """The text of an open file, a megabyte at a time."""
    decoder = codecs.getincrementaldecoder(encoding)("replace")
    while data := file.read(CHUNK_BYTES):
        yield decoder.decode(data)
    yield decoder.decode(b"", True)


def _elements(file, tag: str) -> Iterator[ElementTree.Element]:
    """The elements of one name, each freed once it has been used."""
    parents: list[ElementTree.Element] = []
    for event, element in ElementTree.iterparse(file, ("start", "end")):
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if element.tag == f"{{{_NS['m']}}}{tag}":
            yield element
            if parents:
                parents[-1].clear()


def _sheet_rows(book: zipfile.ZipFile) -> Iterator[dict[int, object]]:
    """The rows of the first worksheet, as values by column."""
    text, cell, number = (f"{{{_NS['m']}}}{tag}" for tag in ("t", "c", "v"))
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        with book.open("xl/sharedStrings.xml") as part:
            shared = ["".join(t.text or "" for t in si.iter(text)) for si in _elements(part, "si")]
    first = ElementTree.fromstring(book.read("xl/workbook.xml")).find("m:sheets/m:sheet", _NS)
    rel_id = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS)
                  if r.get("Id") == rel_id)
    target = target.lstrip("/")
    with book.open(target if target.startswith("xl/") else "xl/" + target) as sheet:
        for row in _elements(sheet, "row"):
            cells: dict[int, object] = {}
            for c in row.findall(cell):
                kind = c.get("t")
                if kind == "inlineStr":
                    value = "".join([t.text or "" for t in c.iter(text)])
                elif (v := c.find(number)) is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind in ("str", "e"):
                    value = v.text
                elif kind == "b":
                    value = v.text == "1"
                else:
                    value = _number(v.text)
                cells[_column_index(c.get("r").rstrip("0123456789"))] = value
            yield cells


def decode_xlsx(file) -> Iterator[pd.DataFrame]:
    """First worksheet of a workbook; first row is the header, empty cells
    are None, numbers stay numbers and text stays text."""
    with zipfile.ZipFile(file) as book:
        rows = _sheet_rows(book)
        header = next(rows, {})
        part = list(islice(rows, PART_ROWS))
        while True:
            width = max((max(r) + 1 for r in (header, *part) if r), default=0)
            titles = [header.get(i) for i in range(width)]
            names = [str(h) if h is not None else f"Unnamed: {i}" for i, h in enumerate(titles)]
            yield pd.DataFrame([[r.get(i) for i in range(width)] for r in part], columns=names,
                               dtype=object)
            if not (part := list(islice(rows, PART_ROWS))):
                return


class _FirstTable(HTMLParser):
    """Collects the rows of the first <table> of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.done = False
        self.rows: list[list[str | None]] = []
        self.cell: list[str] | None = None

    def between_rows(self) -> bool:
        """Whether the table has begun and no tag or cell is open in it."""
        return (self.depth == 1 and not self.done and self.cell is None and not self.rawdata
                and self.cdata_elem is None)

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth == 1 and tag == "tr":
            self.rows.append([])
        elif self.depth == 1 and tag in ("td", "th") and self.rows:
            self.cell = []

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag in ("td", "th") and self.cell is not None:
            self.rows[-1].append("".join(self.cell))
            self.cell = None
        elif tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self.done = True

    def handle_data(self, data):
        if self.cell is not None and not self.done:
            self.cell.append(data)


_INNER_SPACE = re.compile(r"\s*[\r\n]+\s*|\s{2,}")


def tidy_cell(text: str | None) -> str | None:
    """Strip the ends, fold line breaks and runs of white space into one
    space; empty cells become None."""
    if text is None:
        return None
    text = _INNER_SPACE.sub(" ", text.strip())
    return text if text else None


#: Rows without attributes, inner tags or comments, which need no full parser.
_PLAIN_ROWS = re.compile(r"(?:\s*+<tr>(?:\s*+<td>[^<]*+</td>|\s*+<th>[^<]*+</th>)*+\s*+</tr>)++")
_PLAIN_CELLS = re.compile(r"<t[dh]>([^<]*+)")


def _table_rows(file, encoding: str) -> Iterator[list[str | None]]:
    """The rows of the first table of a page."""
    parser, held = _FirstTable(), ""
    for text in decoded_text(file, encoding):
        text = held + text
        end = text.rfind("</tr>") + len("</tr>") if "</tr>" in text else len(text)
        start, held = 0, text[end:]
        if parser.between_rows() and (plain := _PLAIN_ROWS.match(text, 0, end)):
            start = plain.end()
            parser.rows += [[unescape(c) if "&" in c else c for c in _PLAIN_CELLS.findall(row)]
                            for row in plain.group().split("</tr>")[:-1]]
        parser.feed(text[start:end])
        if parser.done:
            break
        yield from parser.rows[:-1]  # the last one may go on
        del parser.rows[:-1]
    parser.feed(held)
    parser.close()
    yield from parser.rows


def decode_html(file, encoding: str = "utf-8") -> Iterator[pd.DataFrame]:
    """First table of a page: the first row is the header."""
    rows = _table_rows(file, encoding)
    titles = next(rows, None)
    if titles is None:
        raise ValueError("no table found on the page")
    header = [tidy_cell(h) or f"Unnamed: {i}" for i, h in enumerate(titles)]
    part = list(islice(rows, PART_ROWS))
    while True:
        body = [[tidy_cell(c) for c in r] + [None] * (len(header) - len(r)) for r in part]
        yield pd.DataFrame([r[:len(header)] for r in body], columns=header, dtype=object)
        if not (part := list(islice(rows, PART_ROWS))):
            return


def decode_pickle(file) -> Iterator[pd.DataFrame]:
    """A pickled pandas frame.  Unpickling runs code: trusted input only."""
    frame = pd.read_pickle(file)
    if not isinstance(frame, pd.DataFrame):
        raise ValueError(f"pickled object is a {type(frame).__name__}, not a DataFrame")
    yield frame


DECODERS = {"xlsx": decode_xlsx, "html": decode_html, "pickle": decode_pickle}
