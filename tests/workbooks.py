"""A minimal xlsx writer for tests: shared strings, date cells, an extra leading sheet, skipped cells."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _ref(col: int, row: int) -> str:
    s, n = "", col + 1
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return f"{s}{row}"


def _cell(ref: str, value, sid) -> str:
    if isinstance(value, dt.datetime):
        days = (value - dt.datetime(1899, 12, 30)).total_seconds() / 86400
        return f'<c r="{ref}" s="1"><v>{days}</v></c>'
    return f'<c r="{ref}" t="s"><v>{sid(str(value))}</v></c>'


def workbook(sheets: dict[str, list[list]]) -> bytes:
    strings: list[str] = []
    index: dict[str, int] = {}

    def sid(v: str) -> int:
        if v not in index:
            index[v] = len(strings)
            strings.append(v)
        return index[v]

    parts = {}
    for n, (name, rows) in enumerate(sheets.items(), start=1):
        body = []
        for r, row in enumerate(rows, start=1):
            cells = "".join(_cell(_ref(c, r), v, sid)
                            for c, v in enumerate(row) if v is not None)
            body.append(f'<row r="{r}">{cells}</row>')
        parts[name] = (n, f'<worksheet xmlns="{NS}"><sheetData>{"".join(body)}</sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{escape(name)}" sheetId="{n}" r:id="rId{n}"/>' for name, (n, _) in parts.items())
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">' + "".join(
            f'<Relationship Id="rId{n}" Type="{REL}/worksheet" Target="/xl/worksheets/s{n}.xml"/>'
            for n, _ in parts.values()) + "</Relationships>")
        for n, xml in parts.values():
            z.writestr(f"xl/worksheets/s{n}.xml", xml)
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{NS}"><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'
                   "</styleSheet>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">' + "".join(
            f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings) + "</sst>")
    return buf.getvalue()
