"""Readers of JSON documents, pages and workbooks that are larger than one part."""

from __future__ import annotations

import io
import json
import zipfile

import pytest

from starling.sources import decoders, feeds


class _Counting(io.BytesIO):
    """A file that knows how much of it has been read."""

    def read(self, size=-1):
        assert size and size > 0, "the whole file was read at once"
        return super().read(size)


def _page(rows: int) -> bytes:
    body = "".join(f"<tr><td>{i}</td><td>a &amp; {i}</td></tr>" if i % 5000 else
                   f"<TR class='x'><td>{i}</td><td><b>a</b> &amp; {i}</TD></tr>" for i in range(rows))
    return (f"<html><table><tr><th>id</th><th>text</th></tr>{body}</table>"
            "<table><tr><td>other</td></tr></table></html>").encode()


def _workbook(rows: int) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    body = "".join(f'<row r="{i + 2}"><c r="A{i + 2}"><v>{i}</v></c><c r="B{i + 2}" t="s"><v>1</v></c></row>'
                   for i in range(rows))
    files = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                           '<sheet name="data" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main}"><si><t>text</t></si><si><r><t>a </t></r><r><t>b</t></r></si></sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1" t="inlineStr">'
                                    f'<is><t>id</t></is></c><c r="B1" t="s"><v>0</v></c></row>{body}'
                                    "</sheetData></worksheet>"}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        for name, text in files.items():
            book.writestr(name, text)
    return out.getvalue()


def test_pages_are_decoded_in_parts():
    rows = 2 * decoders.PART_ROWS + 5
    parts = list(decoders.decode_html(_Counting(_page(rows))))
    assert [len(p) for p in parts] == [decoders.PART_ROWS] * 2 + [5]
    assert [tuple(r) for p in parts for r in p.itertuples(index=False)] == [
        (str(i), f"a & {i}") for i in range(rows)]


def test_workbooks_are_decoded_in_parts():
    rows = decoders.PART_ROWS + 5
    parts = list(decoders.decode_xlsx(io.BytesIO(_workbook(rows))))
    assert [len(p) for p in parts] == [decoders.PART_ROWS, 5]
    assert [tuple(r) for p in parts for r in p.itertuples(index=False)] == [(i, "a b") for i in range(rows)]


def test_a_damaged_json_document_fails_or_is_left_out(spark, tmp_path):
    (tmp_path / "good.json").write_text('[{"a": "x"}]')
    (tmp_path / "bad.json").write_text('{"b": {"0": "x", ')  # damaged on purpose
    with pytest.raises(ValueError, match="bad.json"):
        feeds.read_json_feed(spark, str(tmp_path))
    found = feeds.read_json_feed(spark, str(tmp_path), strict=False)
    assert [r.asDict() for r in found.collect()] == [{"a": "x"}]
