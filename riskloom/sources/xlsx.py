"""Parse an XLSX workbook into rows of cells. Runs on executors, since Spark has no built-in XLSX source."""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from xml.etree import ElementTree

# Built-in number formats for dates and times (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
# Ignore quoted text, escaped characters, colours and conditions when detecting custom date formats.
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\\.|_.|\[[^\]]*\]')
# Characters that XML cannot preserve are escaped, e.g. a carriage return as _x000D_.
_ESCAPE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")
_DAYS_FROM_1900_EPOCH = 25569
_DAYS_FROM_1904_EPOCH = 24107
_VALID_EPOCH_SECONDS = range(-62135596800, 253402300800)


def iter_sheet_rows(
    body: bytes, sheet_name: str | None = None
) -> Iterator[tuple[str, int, list[tuple]]]:
    """Yield the sheet name, row number and cells of each non-empty row below a sheet's header.

    A cell is ``(column number, column name, text, number, Unix seconds, boolean)`` with exactly
    one of the last four set. Raises if the workbook is corrupt or ``sheet_name`` is not found.
    """
    with zipfile.ZipFile(io.BytesIO(body)) as archive:
        if corrupt_entry := archive.testzip():
            raise zipfile.BadZipFile(f"bad checksum in {corrupt_entry}")
        workbook = _Workbook(archive)
        if sheet_name is not None and sheet_name not in workbook.sheets:
            raise LookupError(f"no sheet named {sheet_name!r}")
        for sheet in workbook.sheets if sheet_name is None else [sheet_name]:
            header = {}
            for row_no, cells in workbook.rows(sheet):
                if row_no == 1:
                    header = {i: text for i, (text, *_) in cells.items() if text}
                elif cells:
                    yield sheet, row_no, [
                        (i, header.get(i) or f"unnamed_{i}", *cell)
                        for i, cell in cells.items()
                    ]


class _Workbook:
    """A workbook reader holding the strings, styles and metadata shared by all sheets."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        self.archive = archive
        root = self._part("xl/workbook.xml")
        self.ns = root.tag.removesuffix("workbook")
        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in self._part("xl/_rels/workbook.xml.rels")
        }
        self.sheets = {}
        for sheet in root.iter(f"{self.ns}sheet"):
            rel_id = next(
                value for key, value in sheet.attrib.items() if key.endswith("}id")
            )
            self.sheets[sheet.get("name")] = posixpath.normpath(
                posixpath.join("/xl", targets[rel_id])
            )[1:]

        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in root.iter(f"{self.ns}workbookPr")
        )
        self.epoch_seconds = 86400 * (
            _DAYS_FROM_1904_EPOCH if uses_1904_epoch else _DAYS_FROM_1900_EPOCH
        )
        self.strings = [
            self._text(element) for element in self._optional("xl/sharedStrings.xml")
        ]
        self.date_styles = self._date_styles(self._optional("xl/styles.xml"))

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, tuple]]]:
        """Yield row numbers and non-empty cells by column index. A missing address implies the next position."""
        row_no, row_tag = 0, f"{self.ns}row"
        for _, row in ElementTree.iterparse(self.archive.open(self.sheets[sheet_name])):
            if row.tag != row_tag:
                continue
            row_no = int(row.get("r", row_no + 1))
            column_index = -1
            cells = {}
            for cell in row:
                address = cell.get("r")
                column_index = (
                    _parse_column_index(address) if address else column_index + 1
                )
                if value := self._value(cell):
                    cells[column_index] = value
            row.clear()
            yield row_no, cells

    def _value(self, cell: ElementTree.Element) -> tuple | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            raw_value = "".join(map(self._text, cell.findall(f"{self.ns}is")))
        else:
            raw_value = cell.findtext(f"{self.ns}v")
        if raw_value and cell_type == "s":
            raw_value = self.strings[int(raw_value)]
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "d":
            timestamp = datetime.fromisoformat(raw_value)
            return (
                None,
                None,
                round(timestamp.replace(tzinfo=timestamp.tzinfo or UTC).timestamp()),
                None,
            )
        if cell_type == "b":
            return None, None, None, raw_value in ("1", "true")
        if cell_type != "n":
            return _unescape(raw_value), None, None, None
        number = float(raw_value)
        if cell.get("s") in self.date_styles:
            seconds = math.floor(number * 86400 + 0.5) - self.epoch_seconds
            if seconds in _VALID_EPOCH_SECONDS:
                return None, None, seconds, None
        return None, number, None, None

    def _text(self, element: ElementTree.Element) -> str:
        """Extract plain text or concatenated rich text runs, excluding phonetic hints."""
        return "".join(
            node.findtext(f"{self.ns}t", "")
            for node in (element, *element.findall(f"{self.ns}r"))
        )

    def _date_styles(self, styles: ElementTree.Element) -> set[str]:
        date_format_ids = set(_DATE_FORMAT_IDS)
        for num_fmt in styles.iterfind(f"{self.ns}numFmts/{self.ns}numFmt"):
            if re.search(
                "[dmyhs]",
                _FORMAT_LITERAL_PATTERN.sub("", num_fmt.get("formatCode", "")),
                re.IGNORECASE,
            ):
                date_format_ids.add(int(num_fmt.get("numFmtId")))
        cell_styles = enumerate(styles.iterfind(f"{self.ns}cellXfs/{self.ns}xf"))
        return {
            str(index)
            for index, style in cell_styles
            if int(style.get("numFmtId", 0)) in date_format_ids
        }

    def _part(self, name: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(name))

    def _optional(self, name: str) -> ElementTree.Element:
        return (
            self._part(name)
            if name in self.archive.namelist()
            else ElementTree.Element("absent")
        )


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _parse_column_index(address: str) -> int:
    column_no = 0
    for letter in address.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no - 1
