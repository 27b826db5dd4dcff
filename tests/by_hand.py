"""Naive pure-Python reference implementations, written independently of the Spark code."""

import csv
import io
import re
from collections import defaultdict
from datetime import date
from functools import cache

import regex

from cagebook.schemas import ROSTER_HEADERS


def trim(text):
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def clean_tag(tag):
    if tag is None:
        return None
    if re.fullmatch("[+-]?[0-9]+([.][0-9]+)?", trim(tag)):
        return trim(tag)
    return "".join(re.findall("[0-9]", tag)) or None


def parse_date(text):
    patterns = [
        r"(?P<y>\d{4})-(?P<m>\d\d?)-(?P<d>\d\d?)",
        r"(?P<y>\d{4})/(?P<m>\d\d?)/(?P<d>\d\d?)",
        r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4}|\d\d)",
    ]
    for pattern in patterns:
        if match := re.fullmatch(pattern, trim(text or ""), re.ASCII):
            year = int(match["y"]) + (2000 if len(match["y"]) == 2 else 0)
            try:
                return date(year, int(match["m"]), int(match["d"]))
            except ValueError:
                return None
    return None


def status(dod):
    return "-" if dod is None else trim(dod).lower()


def is_dead(dod):
    return bool(parse_date(dod) or re.search("sperm|f.d.|mia.", status(dod)))


def is_surplus(row):
    return status(row["dod"]).startswith("disp")


def filter_living(rows):
    return [row for row in rows if row["cage"] is not None and not is_dead(row["dod"])]


def counts(genotype):
    """Return the four allele counts and whether the genotype has exactly four valid counts."""
    parts = [] if genotype is None else re.split("[A-Za-z0-9_],", genotype)
    padded = parts + [""] * 4
    raw_counts = [trim(part) for part in padded[:3]] + (
        re.findall("[0-9]+", padded[3]) or [""]
    )[:1]
    allele_counts = [
        int(text) if re.fullmatch("[0-9]{1,9}", text) else None for text in raw_counts
    ]
    return allele_counts, len(parts) == 4 and None not in allele_counts


def count_active_alleles(genotype):
    return sum(count or 0 for count in counts(genotype)[0][:3])


def parse_plate_position(plate):
    """Return the plate ID, well row, well column and well position without leading zeros."""
    if plate is None:
        return None, None, None, None
    plate_id, _, rest = plate.partition("-")
    if well := re.search("([a-zA-Z]+)([^a-zA-Z]+)", rest):
        return plate_id, well[1], well[2], well[1] + well[2].lstrip("0")
    return plate_id, None, None, None


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def export_records(file):
    lines = io.StringIO(
        file["content"].removeprefix("\N{BYTE ORDER MARK}"), newline="\n"
    )
    for _ in range(file["skip_lines"] or 0):
        lines.readline()
    reader = csv.reader(lines, delimiter="," if file["path"].endswith(".csv") else "\t")
    header = next(reader, [])
    records = []
    for cells in reader if {"Tag", "Cage"} <= set(header) else []:
        cells_by_header = dict(reversed(list(zip(header, cells + [""] * len(header)))))
        record = {
            column: cells_by_header.get(title) or None
            for column, title in ROSTER_HEADERS.items()
        }
        if len(cells) <= len(header) and any(record.values()):
            records.append(
                {"path": file["path"], "record_no": len(records) + 1} | record
            )
    return records


def live_files_by_sheet(files):
    """Group live-tab export files by sheet, oldest first."""
    files_by_sheet = defaultdict(list)
    for file in sorted(files, key=lambda file: (file["modified_at"], file["path"])):
        if match := re.search(r"/([^/]*) - Live\.[ct]sv\Z", file["path"]):
            files_by_sheet[match[1]].append(file)
    return files_by_sheet


def find_reachable_nodes(start, adjacency):
    """Return all nodes reachable from ``start`` through one or more edges."""
    visited, stack = set(), [start]
    while stack:
        unvisited = set(adjacency[stack.pop()]) - visited - {None}
        visited |= unvisited
        stack.extend(unvisited)
    return visited


def families(records):
    tags = {clean_tag(row["tag"]) for row in records} - {None}
    adjacency = {tag: {tag} for tag in tags}
    for row in records:
        for raw_parent in f"{row['father'] or ''}/{row['mother'] or ''}".split("/"):
            child = clean_tag(row["tag"])
            parent = clean_tag(raw_parent)
            if child and parent in tags:
                adjacency[child].add(parent)
                adjacency[parent].add(child)
    family_by_tag = {}
    for tag in tags:
        if tag not in family_by_tag:
            members = find_reachable_nodes(tag, adjacency)
            family_by_tag.update(dict.fromkeys(members, (min(members), len(members))))
    return family_by_tag


def build_kinship_function(records):
    """Build a recursive kinship coefficient function, using the first record for each tag."""
    first_record_by_tag = {clean_tag(row["tag"]): row for row in reversed(records)}
    first_record_by_tag.pop(None, None)
    parents = {}
    for tag, row in first_record_by_tag.items():
        parent_tags = (
            clean_tag((row[column] or "").split("/")[0])
            for column in ("father", "mother")
        )
        parents[tag] = [
            parent if parent in first_record_by_tag and parent != tag else None
            for parent in parent_tags
        ]
    get_ancestors = cache(lambda tag: find_reachable_nodes(tag, parents))

    @cache
    def kinship(a, b):
        if a is None or b is None:
            return 0.0
        if a == b:
            return (1 + kinship(*parents[a])) / 2
        if a in get_ancestors(b):
            a, b = b, a
        return sum(kinship(parent, b) for parent in parents[a]) / 2

    def has_acyclic_pedigree(tag):
        return tag in parents and not any(
            ancestor in get_ancestors(ancestor) for ancestor in get_ancestors(tag)
        )

    return lambda a, b: (
        kinship(a, b) if has_acyclic_pedigree(a) and has_acyclic_pedigree(b) else None
    )
