"""Tests for reading, processing and adding tabs to plate workbooks."""

import io
import random
import re
from collections import Counter
from datetime import date, timedelta
from html import unescape
from pathlib import Path
from zipfile import ZipFile, is_zipfile

from cagebook.plans import plates
from cagebook.schemas import PLATE_HEADERS, TABLE_SCHEMAS
from cagebook.sinks.xlsx import add_tabs
from cagebook.sources import xlsx
from cagebook.sources.workbooks import decode_workbooks, split_samples_and_rejects
from tests.by_hand import group_by
from tests.helpers import (
    bag,
    collect_dicts,
    create_df,
    build_rows_xml,
    build_workbook,
    write_table,
)

HEADER = "Plate,Row,Column,Tag"
WELL_POSITIONS = [
    (row, f"{column:02}") for column in range(1, 13) for row in "ABCDEFGH"
]


def parse_cells_with_regex(
    workbook: ZipFile, tab_path: str
) -> dict[int, dict[str, str]]:
    """Return a tab's cell values, keyed by row number and column letter.

    Uses regular expressions instead of an XML parser, so only simple workbooks are supported.
    """

    def extract_texts(xml: str) -> list[str]:
        return [unescape(text) for text in re.findall("<[tv](?: [^>]*)?>([^<]*)<", xml)]

    has_shared_strings = "xl/sharedStrings.xml" in workbook.namelist()
    shared_strings = (
        extract_texts(workbook.read("xl/sharedStrings.xml").decode())
        if has_shared_strings
        else []
    )
    rows = {}
    cell_pattern = r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>'
    for column, row, attributes, inner_xml in re.findall(
        cell_pattern, workbook.read(tab_path).decode(), re.DOTALL
    ):
        text = extract_texts(inner_xml)[0]
        if 't="s"' in attributes:
            text = shared_strings[int(text)]
        elif 's="1"' in attributes:
            text = str(date(1899, 12, 30) + timedelta(float(text)))
        elif "t=" not in attributes:
            text = text.removesuffix(".0")
        rows.setdefault(int(row), {})[column] = text or None
    return rows


def test_decoding_matches_regex_reference_parser(run, tables):
    expected, rejected_paths = [], []
    for file in tables["plate_workbooks"]:
        rows = {1: {}}
        if is_zipfile(io.BytesIO(file["content"])):
            workbook = ZipFile(io.BytesIO(file["content"]))
            rows = parse_cells_with_regex(
                workbook, next(iter(xlsx.get_tab_paths(workbook).values()))
            )
        column_by_header = {header: column for column, header in rows.pop(1).items()}
        if not set(HEADER.split(",")) <= column_by_header.keys():
            rejected_paths.append(file["path"])
            continue
        column_by_header.setdefault("Lineage", column_by_header.get("Strain"))
        for row_number, cells in rows.items():
            values = [
                cells.get(column_by_header.get(aliases[0]))
                for aliases in PLATE_HEADERS.values()
            ]
            expected += [(file["path"], row_number, *values)] if any(values) else []
    result = run("read_plate_workbooks")
    assert bag(result.rows) == bag(expected)
    assert sorted(row["path"] for row in result.table("rejected_workbooks")) == sorted(
        rejected_paths
    )


def test_parses_cell_types():
    styles = (
        '<numFmts><numFmt numFmtId="170" formatCode="yy/m/d"/>'
        '<numFmt numFmtId="171" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs>'
    )
    shared_strings = (
        "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>sound</t></rPh></si>"
    )
    row_xml = (
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c><v>1.2E1</v></c><c s="1"><v>44197.5</v></c>'
        '<c s="2"><v>7</v></c><c r="F3"/><c r="AA3" t="str"><f>A1</f><v> 07</v></c></row>'
    )

    def read_rows(settings: str):
        content = build_workbook(
            row_xml, styles=styles, shared=shared_strings, settings=settings
        )
        return dict(xlsx.iter_first_tab_rows(ZipFile(io.BytesIO(content))))

    assert read_rows("") == {
        3: {2: "rich text", 3: "12", 4: "2021-01-01", 5: "7", 27: " 07"}
    }
    assert read_rows('<workbookPr date1904="1"/>')[3][4] == "2025-01-02"


def test_corrupt_workbooks_do_not_fail_job(spark, tables):
    # Deliberately corrupt workbooks by truncating them or overwriting bytes.
    rng = random.Random(3)
    valid_content = tables["plate_workbooks"][0]["content"]
    files = [
        ("no tag", None, build_workbook(build_rows_xml("Plate,Row,Column", "T1,A,1")))
    ]
    for i in range(400):
        offset = rng.randrange(len(valid_content))
        tail = rng.randbytes(2) + valid_content[offset + 2 :] if i % 10 else b""
        files.append((str(i), None, valid_content[:offset] + tail))
    decoded_df = decode_workbooks(
        create_df(spark, TABLE_SCHEMAS["plate_workbooks"], files)
    )
    samples, rejects = (
        collect_dicts(df) for df in split_samples_and_rejects(decoded_df)
    )
    assert {"path": "no tag", "reason": "no header Tag"} in rejects
    assert len({row["path"] for row in samples}) + len(rejects) == len(files)


def test_processing_returns_counts_per_workbook(run, tables):
    samples_by_path = group_by(run("read_plate_workbooks").rows, "path")
    expected = []
    for file in tables["plate_workbooks"]:
        rows = samples_by_path[file["path"]]
        position_counts = Counter(
            (row["well_row"], (row["well_col"] or "").zfill(2)) for row in rows
        )
        well_counts = [position_counts[well] for well in WELL_POSITIONS]
        num_empty = well_counts.count(0)
        num_shared = sum(count > 1 for count in well_counts)
        counts = (
            len(rows),
            len(rows) - sum(well_counts),
            num_empty,
            num_shared,
            len(rows) + num_empty,
        )
        expected.append((file["path"], bool(rows), *(counts if rows else [0] * 5)))
    assert bag(run("process_plate_workbooks").rows) == bag(expected)


def test_reprocessing_directory_overwrites_outputs_per_plate(spark, tmp_path, out):
    input_dir = tmp_path / "workbooks"
    input_dir.mkdir()
    for name in ("a", "b"):
        (input_dir / f"{name}.xlsx").write_bytes(
            build_workbook(build_rows_xml(HEADER, "T1,A,1,5", "T1,Z,1,6"))
        )
    plates.process_plate_workbooks(spark, str(input_dir), out)
    (input_dir / "a.xlsx").write_bytes(build_workbook(build_rows_xml(HEADER)))
    (input_dir / "b.xlsx").write_bytes(b"cut off")

    counts_df = plates.process_plate_workbooks(spark, str(input_dir), out)

    assert bag(counts_df) == bag(
        [
            ("plates/a.xlsx", True, 0, 0, 96, 0, 96),
            ("plates/b.xlsx", False, 0, 0, 0, 0, 0),
        ]
    )
    expected_row_counts = {
        "plate_layouts": 8,
        "plate_sample_lists": 96,
        "plate_roster_rows": 96,
    }
    for name, row_count in expected_row_counts.items():
        stored_df = out.stored(spark, name, "source_file").read()
        assert bag(stored_df.select("source_file")) == {("plates/a.xlsx",): row_count}
    assert (input_dir / "b.xlsx").read_bytes() == b"cut off"


def test_add_tabs_preserves_existing_tabs():
    original_content = build_workbook(build_rows_xml(HEADER, "T1,A,1,5"))
    rows = [["a & <b>", None, " two\nlines "]]
    workbook = ZipFile(io.BytesIO(add_tabs(original_content, {"Layout": rows}, "A&B")))
    tab_paths = xlsx.get_tab_paths(workbook)
    assert list(tab_paths) == ["samples", "layout", "Layout2"]
    assert parse_cells_with_regex(workbook, tab_paths["Layout2"]) == {
        1: {"A": "a & <b>", "C": " two\nlines "}
    }
    original_workbook = ZipFile(io.BytesIO(original_content))
    assert list(xlsx.iter_first_tab_rows(workbook)) == list(
        xlsx.iter_first_tab_rows(original_workbook)
    )
    assert all(
        "&L&A  A&&B - &D" in unescape(workbook.read(path).decode())
        for path in tab_paths.values()
    )
    assert b"</headerFooter><drawing/>" in workbook.read(tab_paths["layout"])


def test_add_tabs_supports_more_than_26_columns():
    workbook = ZipFile(
        io.BytesIO(
            add_tabs(build_workbook(""), {"Wide": [list(map(str, range(30)))]}, "")
        )
    )
    row = parse_cells_with_regex(workbook, xlsx.get_tab_paths(workbook)["Wide"])[1]
    assert (len(row), row["Z"], row["AA"], row["AD"]) == (30, "25", "26", "29")


def test_saved_workbooks_contain_layout_sample_list_and_roster_tabs(
    spark, tmp_path, out
):
    content = build_workbook(
        build_rows_xml(f"{HEADER},Strain,Parents", "T1,B,1,5,pb7,1 X 2", "T1,Z,1,water")
    )
    files = [("../T1.xlsx", None, content), ("plates/cut.xlsx", None, content[:99])]
    corrupt_buffer = io.BytesIO()
    with ZipFile(io.BytesIO(content)) as source_zip, ZipFile(
        corrupt_buffer, "w"
    ) as corrupt_zip:
        for part in source_zip.namelist():
            # Deliberately truncate the second tab.
            corrupt_zip.writestr(
                part, source_zip.read(part)[: 30 if "sheet1" in part else None]
            )
    files.append(("plates/second tab.xlsx", None, corrupt_buffer.getvalue()))
    write_table(tmp_path, "plate_workbooks", files)

    status_df = plates.write_plate_workbooks(spark, str(tmp_path), out)

    assert bag(status_df.select("path", "saved", "added_rows")) == bag(
        [
            ("../T1.xlsx", True, 8 + 97 + 97),
            *((path, False, None) for path, *_ in files[1:]),
        ]
    )
    (saved_path,) = tmp_path.rglob("*.xlsx")
    assert saved_path.is_relative_to(Path(out.path("211215-bench_workbooks")))
    workbook = ZipFile(saved_path)
    _, _, layout, sample_list, roster = (
        parse_cells_with_regex(workbook, tab)
        for tab in xlsx.get_tab_paths(workbook).values()
    )
    assert [layout[row]["B"] for row in (1, 2, 3)] == ["01", "empty", "5\npb7"]
    wells = [(row["B"], row["C"]) for row in sample_list.values()]
    assert wells == [
        ("Row", "Column"),
        *WELL_POSITIONS[:8],
        ("Z", "01"),
        *WELL_POSITIONS[8:],
    ]
    assert sample_list[3] == {"A": "T1", "B": "B", "C": "01", "D": "t5", "E": "pb7"}
    assert roster[3] == {"A": "5", "J": "1", "K": "2", "L": "pb7", "N": "T1-B01"}
