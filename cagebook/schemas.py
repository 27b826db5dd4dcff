"""Table schemas, source file header mappings and column presets for the colony data."""

from collections.abc import Iterable

# Spreadsheet header for each roster column, in sheet order.
ROSTER_HEADERS = {
    "tag": "Tag",
    "cage": "Cage",
    "ear": "Ear",
    "sex": "Sex",
    "color": "Color",
    "name": "Name",
    "genotype": "Genotype",
    "dob": "DOB",
    "dod": "DOD",
    "father": "Father",
    "mother": "Mother",
    "lineage": "Lineage",
    "genotyping_library": "GenotypingLibrary",
    "plate": "Plate",
    "notes": "Notes",
    "notebook_info": "Notebook info",
}

# Header for each role in a breeding-plan file.
PLAN_HEADERS = {"male": "Male", "female1": "Female1", "female2": "Female2"}

# Accepted headers for each column in a plate's sample sheet; the first one present is used.
PLATE_HEADERS = {
    "plate_id": ["Plate"],
    "well_row": ["Row"],
    "well_col": ["Column"],
    "tag": ["Tag"],
    "parents": ["Parents"],
    "lineage": ["Lineage", "Strain"],
    "cage": ["Cage"],
    "ear": ["Ear"],
    "sex": ["Sex"],
    "color": ["Color"],
    "name": ["Name"],
    "genotype": ["Genotype"],
    "dob": ["DOB"],
    "dod": ["DOD"],
    "notes": ["Notes"],
}

ROSTER_COLUMNS = list(ROSTER_HEADERS)
ARCHIVE_COLUMNS = (
    "cage tag sex ear color name lineage genotype dob dod father mother plate well_row well_col"
    " notes"
).split()
ARCHIVE_HEADERS = {
    column: (ROSTER_HEADERS | {"well_row": "WellRow", "well_col": "WellCol"})[column]
    for column in ARCHIVE_COLUMNS
}
EDITABLE_COLUMNS = "tag cage sex genotype dob dod lineage".split()
PLATE_COLUMNS = [*PLATE_HEADERS, "strain"]
ROLES = list(PLAN_HEADERS)

# Commonly used column selections for animal listings.
COLUMN_PRESETS = {
    "brief": "tag ear sex color dob lineage".split(),
    "standard": "tag cage ear sex color dob lineage plate".split(),
    "with_wells": (
        "tag cage ear sex color dob lineage plate genotype plate_id well_row well_col position"
    ).split(),
    "shipment": "tag cage ear sex color genotype dob lineage".split(),
    "master": [column for column in ROSTER_COLUMNS if column != "notebook_info"],
}


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema fragment that declares the given columns as strings."""
    return ", ".join(f"{name} string" for name in names)


TABLE_SCHEMAS = {
    "roster": f"row_id bigint, {string_columns_ddl(ROSTER_COLUMNS)}",
    "roster_archive": f"row_id bigint, {string_columns_ddl(ARCHIVE_COLUMNS)}",
    "roster_edits": (
        "edit_id bigint, row_id bigint, edited_at timestamp, synced_at timestamp,"
        f" deleted boolean, {string_columns_ddl(EDITABLE_COLUMNS)}"
    ),
    "roster_exports": "path string, modified_at timestamp, skip_lines int, content string",
    "breeding_plans": f"row_id bigint, source_file string, {string_columns_ddl(ROLES)}",
    "breeding_files": "path string, modified_at timestamp, content string",
    "plate_samples": f"row_id bigint, source_file string, {string_columns_ddl(PLATE_COLUMNS)}",
    "plate_workbooks": "path string, modified_at timestamp, content binary",
    "tag_requests": "request_id bigint, message string",
    "age_requests": (
        "request_id bigint, on_date date, youngest_weeks double, oldest_weeks double,"
        " lineage_text string, sex_text string"
    ),
}
