"""Edge-case rows appended to the smallest test tables.

All data is synthetic, including the malformed text. Values are sampled from short lists, so keys
are heavily duplicated and skewed: a third of the samples are forced to the list's first value.
"""

import random
from datetime import UTC, date, datetime, timedelta

from cagebook.schemas import (
    ARCHIVE_COLUMNS,
    EDITABLE_COLUMNS,
    PLATE_COLUMNS,
    ROLES,
    ROSTER_COLUMNS,
)

FULLWIDTH_SPACE = "\N{IDEOGRAPHIC SPACE}"
FULLWIDTH_DIGITS = "\N{FULLWIDTH DIGIT ONE}\N{FULLWIDTH DIGIT TWO}"
MOUSE_EMOJI = "\N{MOUSE}"
BASE_TIMESTAMP = datetime(2021, 12, 20, 23, 30, tzinfo=UTC)

TAGS = [
    "7",
    *map(str, range(1, 60)),
    "t12",
    "012",
    "12.0",
    " 13\t",
    "51-52",
    "+5",
    "-5",
    "none",
    "",
    "Tag",
    FULLWIDTH_DIGITS,
    "9" * 18,
    "9" * 19,
    "14\n",
    None,
]
DATES = [
    "2021-08-02",
    "2021-8-1",
    "2021/9/30",
    "6/2/2021",
    "7/15/19",
    "2019-08-01",
    "2019-07-22",
    "2019-9-1",
    f"{FULLWIDTH_SPACE}2020-04-02\xa0",
    "2020-04-01",
    "2020-10-20",
    "2/30/2021",
    "2/29/20",
    "13/1/2021",
    "2021-11-30",
    "2021-12-01",
    "1/1/98",
    "1999-12-31",
    "2021-2/3",
    "5522",
    "",
    None,
]
PARENTS = [
    "7",
    *map(str, range(1, 25)),
    "t3/4",
    "5 / 6/5",
    "/8",
    "999999",
    "bought in",
    "",
    None,
]
LINEAGES = [
    "1763PB#7",
    "1763PB#3",
    "1763PB#",
    " 1763pb#7",
    f"1763PB{MOUSE_EMOJI}7",
    "PB#21",
    "pb7",
    "INS pb3",
    "ins21",
    "fCas9 SYN",
    "fCas9 hCD2",
    "Cas9 x PB#7",
    "J024858-Cas9",
    "PBF",
    "x",
    "NA",
    "*",
    "",
    "a very long name for a lineage that goes on and on",
    None,
]
VALUES_BY_COLUMN = {
    "tag": TAGS,
    "cage": [
        "NRB1",
        "nrb1",
        "NRB1 ",
        "HOP2",
        "",
        "not included yet",
        MOUSE_EMOJI,
        FULLWIDTH_DIGITS,
        None,
        None,
        *(f"HAT{number}" for number in range(150)),
    ],
    "ear": ["L", "1-2", "", "-", "a|b", None],
    "sex": ["F", "M", "M", "M", "f", "m", "M/F", "F ", "-", "", None],
    "color": ["black", "-", "", None],
    "name": ["m1", "x", "-", None],
    "genotype": [
        None,
        "12E, 5I, 3S, 4ina",
        "0E, 0I, 0S, 0ina",
        "12,5,3,4",
        "1E, 2I",
        "4E, ?I, 4S, 2ina",
        "1E, 2I, 3S, 4ina, 5unk",
        "1E, 2I, 3S, 1234567890",
        f"7{FULLWIDTH_SPACE}E,\t8I, 9S, ina 2 or 3",
        "score:7.5",
        "score: -2 :3",
        "score:NaN",
        "score:7%",
        "f/f,cre-",
        "f/+,cre-,x",
        "f/f,",
        "",
    ],
    "dob": DATES,
    "dod": [
        None,
        "disp",
        "disp",
        " Dispensible\xa0",
        "not disp",
        "breeder",
        "BREEDER\t",
        "hold",
        "mia",
        "mia ",
        "mia?",
        "fd",
        "faded",
        "f\nd.",
        "f\rd.",
        "sperm",
        "transferred out",
        "pb3_tier1",
        "ship to site-b",
        "site-c",
        "for site-d",
        "requested euthanasia",
        "CROSS",
        " ",
        "-",
        "2021-08-31",
        "9/1/21",
        "2018-01-01",
        "2021-02-23 fd",
    ],
    "father": PARENTS,
    "mother": ["8", *PARENTS],
    "lineage": LINEAGES,
    "strain": [None, "old", ""],
    "genotyping_library": [None, "L1"],
    "plate": [
        "T1-A01",
        "T1-A1",
        "T1-H012",
        "T1-A00",
        "T1-A01-2",
        "T1-3B7 redo",
        "t1-a01",
        "T1-AA1",
        "T1-",
        "-B2",
        "T1-A1234567890",
        "tube",
        "",
        None,
    ],
    "notes": [
        None,
        "Bred with T7, bred with 7 and bred with t012",
        "bred with 404",
        "PROLAPSE",
    ],
    "notebook_info": [None, "T12", "Plate 3", "plate 3", " T1", ""],
    "plate_id": ["T1", "t1", "", None],
    "well_row": ["A", "B", "H", "b", "Z", "AB", "", None],
    "well_col": ["1", "01", "2", "12", "012", "13", "0", "", None],
    "parents": ["1x2", " 3 X 4/5", "6", "x", "1x2x3", "", None],
    "role": [
        "t7",
        *(f"t{number}" for number in range(1, 15)),
        "T12",
        "tt8t",
        "t",
        "12 ",
        "",
        None,
    ],
}
PLAN_PATHS = [
    "Breedings/PB7-210827/cage_compositions1.txt",
    "Breedings/PB3-2021-02-30_cage_compositions2.txt",
    "Breedings/drafts/compositions1_and_compositions2.txt",
    "elsewhere/plan.txt",
]
PLAN_TEXTS = [
    "Female1\tMale\tMale\r\nt8\tt7\tt9\r\n\r\n\t\r\ntt\n",
    "Male\nt12\textra\n \n",
    "\nMale\nt1\n",
    "",
]
EXPORT_TEXTS = {
    "a/x - y - Live.csv": (
        'Cage,Tag,Tag,Notes\nNRB1,1,2,"a,""b""\r\nc"\n,,9,\nHAT2,3,4,5,6\nhat2,t4'
    ),
    "b/x - y - Live.tsv": 'Tag\tCage\tDOD\r\n1\tNRB2\tdisp\r\n1\tNRB3\r\n""\t\r\n5"\t\t"mia?"\r\n',
    "c/x - y - Live.tsv": "Tag\tCage\nnone\tNRB1\n",
    "a/gone - Live.tsv": "Tag\tCage\tSex\tDOD\n1\tNRB1\tF\tdisp\n2\tNRB1\tF\n",
    "b/gone - Live.tsv": "tag\tCage\n1\tNRB1\n",
    "a/empty - Live.csv": "",
    "unnamed.txt": "Tag\tCage\n1\tHOP1\n",
}


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate extra rows for each table, with sparse negative IDs."""
    rng = random.Random(seed)

    def sample_skewed(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def sample_row(columns):
        is_null_row = rng.random() < 0.02
        return {
            column: None if is_null_row else sample_skewed(VALUES_BY_COLUMN[column])
            for column in columns
        }

    def sample_ids(count):
        return rng.sample(range(-(10**12), 0), count)

    roster = [
        {"row_id": row_id} | sample_row(ROSTER_COLUMNS) for row_id in sample_ids(1200)
    ]
    edits = []
    for edit_id in sample_ids(300):
        edited_at = BASE_TIMESTAMP + timedelta(minutes=30 * rng.randrange(4))
        metadata = {
            "edit_id": edit_id,
            "row_id": sample_skewed(
                [row["row_id"] for row in roster[:60]] + [-1, -2, -3]
            ),
            "edited_at": edited_at,
            "synced_at": edited_at + timedelta(hours=1, microseconds=rng.randrange(2)),
            "deleted": rng.random() < 0.3,
        }
        edits += [metadata | sample_row(EDITABLE_COLUMNS)] * rng.choice([1, 1, 2])

    lineage_texts = ["PB#", "7", "#7", "for a lineage that goes on and", *LINEAGES]
    weeks = [
        0.0,
        6.5,
        9.0,
        30.0,
        1000.0,
        1000.5,
        -1.0,
        float("nan"),
        float("inf"),
        None,
    ]
    return {
        "roster": roster,
        "roster_archive": [
            {"row_id": row_id} | sample_row(ARCHIVE_COLUMNS)
            for row_id in sample_ids(100)
        ],
        "roster_edits": edits,
        "plate_samples": [{"row_id": 0, "source_file": "plates/blank.xlsx"}]
        + [
            {"row_id": row_id, "source_file": f"plates/{sample_skewed('abc')}.xlsx"}
            | sample_row(PLATE_COLUMNS)
            for row_id in sample_ids(200)
        ],
        "breeding_plans": [
            {
                "row_id": row_id,
                "source_file": sample_skewed(PLAN_PATHS) + str(row_id % 20),
            }
            | {role: sample_skewed(VALUES_BY_COLUMN["role"]) for role in ROLES}
            for row_id in sample_ids(120)
        ],
        "breeding_files": [
            {"path": path, "modified_at": BASE_TIMESTAMP, "content": text}
            for path, text in zip(PLAN_PATHS, PLAN_TEXTS)
        ],
        "roster_exports": [
            {
                "path": f"exports/{path}",
                "modified_at": BASE_TIMESTAMP,
                "skip_lines": None,
                "content": text,
            }
            for path, text in EXPORT_TEXTS.items()
        ],
        "plate_workbooks": [
            {"path": "plates/cut.xlsx", "modified_at": BASE_TIMESTAMP, "content": b"PK"}
        ],
        "tag_requests": [
            {"request_id": -index, "message": message}
            for index, message in enumerate(
                ["t7, 7 and 012", FULLWIDTH_DIGITS, "12.0\n9", "", None], 1
            )
        ],
        "age_requests": [
            {
                "request_id": request_id,
                "on_date": sample_skewed([date(2021, 9, 30), date(2019, 9, 16), None]),
                "youngest_weeks": sample_skewed(weeks),
                "oldest_weeks": sample_skewed([200.0, *weeks]),
                "lineage_text": sample_skewed(lineage_texts),
                "sex_text": sample_skewed([None, "", "F", "M", "/"]),
            }
            for request_id in sample_ids(300)
        ],
    }
