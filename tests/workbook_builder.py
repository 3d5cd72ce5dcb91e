"""Build small in-memory XLSX workbooks for use as test input."""

import io
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def build_workbook(sheets: dict[str, list]) -> bytes:
    """Serialize a mapping of sheet names to rows as XLSX bytes.

    Odd rows use shared strings and built-in formats; even rows use inline rich text and custom formats.
    """
    shared_strings = []

    def render_cell(row_no: int, column_index: int, value) -> str:
        column_letters = ("", "A")[column_index // 26] + chr(
            ord("A") + column_index % 26
        )
        tag_prefix = f'<c r="{column_letters}{row_no}"'
        is_odd_row = row_no % 2
        if isinstance(value, datetime):
            return f'{tag_prefix} s="{2 - is_odd_row}"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
        if isinstance(value, bool):
            return f'{tag_prefix} t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return f'{tag_prefix} s="{0 if is_odd_row else 3}"><v>{value}</v></c>'
        if is_odd_row:
            shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            return f'{tag_prefix} t="s"><v>{len(shared_strings) - 1}</v></c>'
        runs_xml = "".join(
            f"<r><t>{escape(run)}</t></r>" for run in (value[:1], value[1:])
        )
        return f'{tag_prefix} t="inlineStr"><is>{runs_xml}</is></c>'

    def render_row(row_no: int, values) -> str:
        cells_xml = "".join(
            render_cell(row_no, column_index, value)
            for column_index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    parts, sheets_xml, relationships_xml = {}, "", ""
    for sheet_index, (name, rows) in enumerate(sheets.items()):
        rows_xml = "".join(
            render_row(row_no, values) for row_no, values in enumerate(rows, 1)
        )
        worksheet_xml = f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/part{sheet_index}.xml"] = worksheet_xml
        sheets_xml += f'<sheet name="{name}" r:id="link{sheet_index}"/>'
        relationships_xml += f'<Relationship Id="link{sheet_index}" Target="{"/xl/" * (sheet_index % 2)}worksheets/part{sheet_index}.xml"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{MAIN_NAMESPACE}">{"".join(shared_strings)}</sst>'
    )
    parts["xl/styles.xml"] = (
        f'<styleSheet xmlns="{MAIN_NAMESPACE}">{STYLES_XML}</styleSheet>'
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()
