"""A small XLSX codec for executor-side code: the first sheet's cells with
their types, and single-sheet workbooks with text and number cells.

Only the parts of the format these jobs meet are handled: shared strings,
inline strings, formula strings, numbers and booleans, sparse rows.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def column_index(letters: str) -> int:
    """1-based column number of 'A', 'B', ..., 'AA'..."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def column_letters(index: int) -> str:
    out = ""
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = workbook.find(f"{MAIN}sheets/{MAIN}sheet")
    rel_id = sheet.get(f"{REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def iter_first_sheet_cells(data: bytes | io.IOBase) -> Iterator[tuple[int, int, str, str | None, float | None]]:
    """(sheet_row, column, kind, text, number) of every non-empty cell of the
    first sheet; kind is 'text', 'number' or 'bool'."""
    zf = zipfile.ZipFile(io.BytesIO(data) if isinstance(data, bytes) else data)
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text_of(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
    with zf.open(_first_sheet_path(zf)) as sheet:
        row_no, col_no = 0, 0
        for event, node in ET.iterparse(sheet, events=("start", "end")):
            if event == "start":
                if node.tag == f"{MAIN}row":  # rows and cells without a reference follow the ones before
                    row_no, col_no = int(node.get("r") or row_no + 1), 0
                continue
            if node.tag == f"{MAIN}row":
                node.clear()
                continue
            if node.tag != f"{MAIN}c":
                continue
            ref = _CELL_REF.match(node.get("r") or "")
            if ref:
                col_no, row_no = column_index(ref.group(1)), int(ref.group(2))
            else:
                col_no += 1
            kind = node.get("t", "n")
            value = node.find(f"{MAIN}v")
            raw = value.text if value is not None else None
            if kind == "s" and raw is not None:
                yield row_no, col_no, "text", shared[int(raw)], None
            elif kind == "inlineStr":
                yield row_no, col_no, "text", _text_of(node), None
            elif kind in ("str", "e") and raw is not None:
                yield row_no, col_no, "text", raw, None
            elif kind == "b" and raw is not None:
                yield row_no, col_no, "bool", raw, float(raw)
            elif raw is not None and raw != "":
                yield row_no, col_no, "number", None, float(raw)


_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>'
)


def _workbook_xml(sheet_name: str) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'<sheets><sheet name="{escape(sheet_name, {chr(34): "&quot;"})}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{repr(float(value)) if isinstance(value, float) else value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is></c>'


def build_workbook(rows: Iterable[list], sheet_name: str = "Sheet1") -> bytes:
    """A one-sheet workbook: strings become text cells, numbers number cells,
    None an empty cell. The first row is usually the header."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
        zf.writestr("_rels/.rels", _ROOT_RELS)
        zf.writestr("xl/workbook.xml", _workbook_xml(sheet_name))
        zf.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        with zf.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(
                b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            )
            for r, row in enumerate(rows, start=1):
                cells = "".join(_cell(f"{column_letters(c)}{r}", v) for c, v in enumerate(row, start=1))
                sheet.write(f'<row r="{r}">{cells}</row>'.encode("utf-8"))
            sheet.write(b"</sheetData></worksheet>")
    return out.getvalue()
