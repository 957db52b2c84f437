"""Helpers for building small .xlsx workbooks, with shared strings and styled dates as spreadsheet programs store them."""

import re
from collections.abc import Iterable, Sequence
from datetime import date
from io import BytesIO
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"

# Cell style 1 is a built-in date format, 2 a custom datetime format, and 3 a custom number format.
_STYLES_XML = """<numFmts>
    <numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>
    <numFmt numFmtId="165" formatCode="[Red]0.00 &quot;days&quot;"/>
</numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""


def pack_workbook(
    rows_xml: str, shared_strings_xml: str = "", settings_xml: str = ""
) -> bytes:
    """Build an .xlsx archive from XML fragments. The first sheet is stored as sheet3.xml, not the usual sheet1.xml."""
    relationship_xml = f'<Relationship Id="rId7" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet3.xml"/>'
    sheets_xml = '<sheets><sheet name="Data" sheetId="3" r:id="rId7"/></sheets>'
    parts = {
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{settings_xml}{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{relationship_xml}</Relationships>'
        ),
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES_XML}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/worksheets/sheet3.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook_bytes(rows: Iterable[Sequence]) -> bytes:
    """Serialize rows of strings, numbers and dates to a workbook of up to 26 columns. None cells are omitted."""
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip(ascii_uppercase, values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    def render_shared_string(text: str) -> str:
        text = re.sub(
            r"[\x00-\x1f]|_(?=x[0-9A-Fa-f]{4}_)",
            lambda match: f"_x{ord(match[0]):04X}_",
            text,
        )
        return f'<si><t xml:space="preserve">{escape(text)}</t></si>'

    rows_xml = "".join(
        render_row(row_number, values)
        for row_number, values in enumerate(rows, start=1)
    )
    return pack_workbook(rows_xml, "".join(map(render_shared_string, shared_strings)))
