"""Add tabs and print headers to an XLSX workbook while preserving its existing content."""

import io
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import chain, count, product
from string import ascii_uppercase
from xml.dom import minidom
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

from cagebook.sources.xlsx import WORKBOOK, WORKBOOK_LINKS, get_tab_paths

Rows = Sequence[Sequence[str | None]]

_CONTENT_TYPES = "[Content_Types].xml"
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_TAB_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"

# Worksheet elements that the OOXML schema places after <headerFooter>.
_AFTER_PRINT_HEADER = (
    "rowBreaks colBreaks customProperties cellWatches ignoredErrors smartTags drawing legacyDrawing"
    " legacyDrawingHF drawingHF picture oleObjects controls webPublishItems tableParts extLst"
).split()
_ROWS = re.compile(rb"(<row\b.*)</sheetData>", re.DOTALL)
_ROWS_STAND_IN = b"<!--rows-->"
_NOT_ALLOWED_IN_XML = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f]")


def _generate_column_letters() -> Iterator[str]:
    """Generate spreadsheet column labels: A to Z, then AA, AB and so on."""
    return (
        "".join(letters)
        for length in count(1)
        for letters in product(ascii_uppercase, repeat=length)
    )


def _build_worksheet_xml(rows: Rows) -> bytes:
    def build_cell_xml(cell_ref: str, text: str) -> str:
        escaped = escape(_NOT_ALLOWED_IN_XML.sub("", text), {"\r": "&#13;"})
        return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escaped}</t></is></c>'

    xml_rows = []
    for row_number, values in enumerate(rows, 1):
        cells = (
            build_cell_xml(f"{col}{row_number}", text)
            for col, text in zip(_generate_column_letters(), values)
            if text
        )
        xml_rows.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    sheet_data = "".join(xml_rows)
    return f'<worksheet xmlns="{_MAIN}"><sheetData>{sheet_data}</sheetData></worksheet>'.encode()


def _insert_element(
    parent: minidom.Element, name: str, attributes: Mapping[str, str], before=None
):
    element = parent.ownerDocument.createElement(
        parent.tagName.replace(parent.localName, name)
    )
    for key, value in attributes.items():
        element.setAttribute(key, value)
    return parent.insertBefore(element, before)


def _with_print_header(tab: bytes, text: str) -> bytes:
    # Swap the rows for a placeholder and restore them verbatim; parsing them would dominate runtime.
    rows_xml = match[1] if (match := _ROWS.search(tab)) else _ROWS_STAND_IN
    document = minidom.parseString(tab.replace(rows_xml, _ROWS_STAND_IN, 1))
    sheet = document.documentElement
    for existing_header in [
        node for node in sheet.childNodes if node.localName == "headerFooter"
    ]:
        sheet.removeChild(existing_header)
    next_sibling = next(
        (node for node in sheet.childNodes if node.localName in _AFTER_PRINT_HEADER),
        None,
    )
    header = _insert_element(
        _insert_element(sheet, "headerFooter", {}, next_sibling), "oddHeader", {}
    )
    header.appendChild(document.createTextNode(text))
    return document.toxml("UTF-8").replace(_ROWS_STAND_IN, rows_xml, 1)


def _next_unused_name(template: str, existing_names: Collection[str]) -> str:
    lowercase_names = {name.lower() for name in existing_names}
    candidates = (template.format(suffix) for suffix in chain([""], count(2)))
    return next(name for name in candidates if name.lower() not in lowercase_names)


def add_tabs(content: bytes, new_tabs: Mapping[str, Rows], initials: str) -> bytes:
    """Append ``new_tabs`` and set every tab's print header to its name, initials and date."""
    input_zip = ZipFile(io.BytesIO(content))
    parts = {name: input_zip.read(name) for name in input_zip.namelist()}
    tab_paths = get_tab_paths(input_zip)
    metadata_paths = [_CONTENT_TYPES, WORKBOOK_LINKS, WORKBOOK]
    content_types, rels, workbook = documents = [
        minidom.parseString(parts[name]) for name in metadata_paths
    ]
    sheet_elements = workbook.getElementsByTagNameNS("*", "sheet")
    tab_ids = count(max(int(tab.getAttribute("sheetId")) for tab in sheet_elements) + 1)

    for (requested_name, rows), tab_id in zip(new_tabs.items(), tab_ids):
        name, part_path = _next_unused_name(
            requested_name + "{}", tab_paths
        ), _next_unused_name("xl/worksheets/bench{}.xml", parts)
        tab_paths[name], parts[part_path], rel_id = (
            part_path,
            _build_worksheet_xml(rows),
            f"rIdBench{tab_id}",
        )
        _insert_element(
            content_types.documentElement,
            "Override",
            {"PartName": f"/{part_path}", "ContentType": _TAB_TYPE},
        )
        rel_attrs = {
            "Id": rel_id,
            "Type": f"{_LINKS}/worksheet",
            "Target": f"/{part_path}",
        }
        _insert_element(rels.documentElement, "Relationship", rel_attrs)
        sheet_attrs = {
            "name": name,
            "sheetId": str(tab_id),
            "xmlns:r": _LINKS,
            "r:id": rel_id,
        }
        _insert_element(sheet_elements[0].parentNode, "sheet", sheet_attrs)

    parts.update(
        (name, document.toxml("UTF-8"))
        for name, document in zip(metadata_paths, documents)
    )
    for part_path in tab_paths.values():
        parts[part_path] = _with_print_header(
            parts[part_path], f"&L&A  {initials.replace('&', '&&')} - &D"
        )

    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as output_zip:
        for name, data in parts.items():
            output_zip.writestr(ZipInfo(name), data, ZIP_DEFLATED)
    return buffer.getvalue()
