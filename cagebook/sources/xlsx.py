"""Minimal XLSX parser for sample sheets. Runs on the executors."""

import posixpath
import re
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree import ElementTree
from zipfile import ZipFile

WORKBOOK = "xl/workbook.xml"
WORKBOOK_LINKS = "xl/_rels/workbook.xml.rels"

# IDs of the built-in number formats that display a date.
_BUILT_IN_DATE_FORMATS = set("14 15 16 17 22 27 28 29 30 31 36 50 51 54 57 58".split())
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


def _parse_part(workbook: ZipFile, part: str) -> ElementTree.Element:
    return ElementTree.fromstring(workbook.read(part))


def _resolve_part_name(rel: ElementTree.Element) -> str:
    return posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip("/")


def _parse_optional_part(workbook: ZipFile, kind: str) -> ElementTree.Element:
    for rel in _parse_part(workbook, WORKBOOK_LINKS):
        if rel.attrib["Type"].endswith(f"/{kind}"):
            return _parse_part(workbook, _resolve_part_name(rel))
    return ElementTree.Element("absent")


def get_tab_paths(workbook: ZipFile) -> dict[str, str]:
    """Map each tab name to its worksheet path in the archive, in tab order."""
    paths_by_rel_id = {
        rel.attrib["Id"]: _resolve_part_name(rel)
        for rel in _parse_part(workbook, WORKBOOK_LINKS)
    }
    return {
        tab.attrib["name"]: paths_by_rel_id[rel_id]
        for tab in _parse_part(workbook, WORKBOOK).iterfind("{*}sheets/{*}sheet")
        for attribute, rel_id in tab.items()
        if attribute.endswith("}id")
    }


def _namespace_prefix(element: ElementTree.Element) -> str:
    """Return the tag's ``{namespace}`` prefix, which is much faster to match than a wildcard."""
    return element.tag[: element.tag.find("}") + 1]


def _extract_text(item: ElementTree.Element) -> str:
    ns = _namespace_prefix(item)
    return "".join(
        run.findtext(f"{ns}t", "") for run in [item, *item.findall(f"{ns}r")]
    )


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    date_format_ids = _BUILT_IN_DATE_FORMATS | {
        custom_format.attrib["numFmtId"]
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dyDY]", _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"])
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in date_format_ids
    }


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_numeric_cell(raw_value: str, is_date: bool, uses_1904_epoch: bool) -> str:
    number = float(raw_value)
    if is_date:
        # Excel's 1900 date system treats 1900 as a leap year, shifting later dates by one day.
        epoch = (
            date(1904, 1, 1)
            if uses_1904_epoch
            else date(1899, 12, 31 if number < 60 else 30)
        )
        if 0 <= number <= (date.max - epoch).days:
            return (epoch + timedelta(days=int(number))).isoformat()
    if raw_value.isdecimal():
        return str(int(raw_value))
    return str(int(number)) if number.is_integer() else repr(number)


def iter_first_tab_rows(workbook: ZipFile) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield ``(row_number, {column_number: text})`` for the first tab, omitting empty cells."""
    shared_strings = [
        _extract_text(item)
        for item in _parse_optional_part(workbook, "sharedStrings").iterfind("{*}si")
    ]
    date_styles = _find_date_styles(_parse_optional_part(workbook, "styles"))
    properties = _parse_part(workbook, WORKBOOK).find("{*}workbookPr")
    uses_1904_epoch = properties is not None and properties.get("date1904") in (
        "1",
        "true",
    )
    tab = _parse_part(workbook, list(get_tab_paths(workbook).values())[0])
    ns = _namespace_prefix(tab)

    def get_cell_text(cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{ns}v")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.findall(f"{ns}is")))
        if raw_value and cell_type == "s":
            return shared_strings[int(raw_value)]
        if raw_value and cell_type == "n":
            return _format_numeric_cell(
                raw_value, cell.get("s", "0") in date_styles, uses_1904_epoch
            )
        return (
            raw_value.partition("T")[0] if raw_value and cell_type == "d" else raw_value
        )

    row_number = 0
    for row in tab.iter(f"{ns}row"):
        row_number = int(row.get("r", row_number + 1))
        cells, column = {}, 0
        for cell in row.findall(f"{ns}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if text := get_cell_text(cell):
                cells[column] = text
        yield row_number, cells
