"""Roster documents: from decoded pages to classified player records.

Every step is a column expression, a window or an explode; nothing leaves
the JVM. The only shuffles are the page de-duplication, the per-document
context fill (split into page ranges so a huge document stays parallel) and
the join that brings the page tables back to the pages that belong to a club.

Input pages have the ``roster_pages`` layout: ``doc_id, file_name, page_no,
text, tables`` where ``tables`` is a list of tables, each a list of rows,
each a list of (possibly null) cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtab.functions.ordered import forward_fill
from pitchtab.functions.text import glob_to_regex, java_pattern, strip_ws

# File-name pattern that selects roster documents.
ROSTER_GLOB = "*Roster Profile*.pdf"

# Leading pages of every document that are covers and carry no roster.
COVER_PAGES = 3

# Page heading naming the club: upper-case words before "| ROSTER PROFILE".
TEAM_PATTERN = r"^([A-Z\s&.]+)\s*\|\s*ROSTER PROFILE"
# Roster construction model: the rest of the line after the label.
MODEL_PATTERN = r"Roster Construction Model:\s*(.+)"
# Allocation-money budget: digits and commas after the label (the label always says 2025).
GAM_PATTERN = r"2025 GAM AVAILABLE\s*\$?([\d,]+)"

# Header phrase that marks a roster table's header row.
HEADER_MARKER = "ROSTER DESIGNATION"

# Name-column values that are section titles or repeated headers, matched as
# upper-cased substrings.
SECTION_TERMS = [
    "NAME",
    "SENIOR ROSTER",
    "SUPPLEMENTAL ROSTER",
    "SUPPLEMENTAL SPOT",
    "OFF-ROSTER",
    "DESIGNATED PLAYERS",
    "U22 INITIATIVE",
    "UNAVAILABLE PLAYERS",
    "NO.",
]

# Designation rules, first match wins: (substrings of the designation, category).
CATEGORY_RULES = [
    (["Designated Player", "Young Designated"], "Designated Player"),
    (["U22 Initiative"], "U22 Initiative"),
    (["TAM Player"], "TAM Player"),
    (["Homegrown"], "Homegrown"),
    (["Generation adidas"], "Generation Adidas"),
]
DEFAULT_CATEGORY = "Standard"

# The nine output fields of a roster record, in order.
RECORD_FIELDS = [
    "team",
    "name",
    "roster_designation",
    "current_status",
    "contract_thru",
    "option_years",
    "category",
    "roster_model",
    "team_gam_2025",
]

# Width of the page ranges used to split one document across tasks.
PAGE_RANGE = 4096


def _jre(pattern: str, flags: str = "") -> str:
    """Java form of a pattern: Unicode white space and digits, ``\\n``-only line ends."""
    return f"(?d{flags})" + java_pattern(pattern)


# --- documents -------------------------------------------------------------


def select_documents(files: DataFrame, glob: str = ROSTER_GLOB) -> DataFrame:
    """Roster documents of a file listing, chosen by a case-sensitive name glob.

    ``*`` never crosses ``/``, so files listed under a subfolder are skipped.
    """
    return files.where(F.col("file_name").rlike(glob_to_regex(glob))).select(
        F.col("path").alias("doc_id"), "folder", "file_name", "modified_at"
    )


def season_of(file_name: Column) -> Column:
    """Season of a roster document: ``2025`` if its name says so, else ``2024``."""
    return F.when(file_name.contains("2025"), F.lit("2025")).otherwise(F.lit("2024"))


def assign_season(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "file_name", season_of(F.col("file_name")).alias("season"))


def unique_pages(pages: DataFrame) -> DataFrame:
    """One row per (doc_id, page_no); repeated pages are identical copies."""
    return pages.dropDuplicates(["doc_id", "page_no"])


# --- page context ------------------------------------------------------------


def filter_pages(pages: DataFrame, skip: int = COVER_PAGES) -> DataFrame:
    """Drop cover pages and pages without text; they set no context."""
    return pages.where((F.col("page_no") > skip) & F.col("text").isNotNull() & (F.length("text") > 0))


def _first_group(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def team_heading(text: Column, pattern: str = TEAM_PATTERN) -> Column:
    """Club name from a ``CLUB | ROSTER PROFILE`` heading, stripped; null if none."""
    return strip_ws(_first_group(text, _jre(pattern, "m")))


def roster_model(text: Column, pattern: str = MODEL_PATTERN) -> Column:
    """Roster construction model: rest of the line after its label; null if none."""
    return strip_ws(_first_group(text, _jre(pattern)))


def gam_budget(text: Column, pattern: str = GAM_PATTERN) -> Column:
    """Allocation-money figure as digits (commas dropped); null if none."""
    return F.replace(_first_group(text, _jre(pattern)), F.lit(","), F.lit(""))


def page_context(pages: DataFrame) -> DataFrame:
    """Team, model and budget read from each filtered page's own text."""
    text = F.col("text")
    return pages.select(
        "doc_id",
        "page_no",
        team_heading(text).alias("team"),
        roster_model(text).alias("roster_model"),
        gam_budget(text).alias("gam"),
    )


def carry_context(context: DataFrame, page_range: int = PAGE_RANGE) -> DataFrame:
    """Carry each context value forward within its document (``''`` overwrites too).

    Returns every filtered page with its carried ``team, roster_model, gam``.
    """
    return forward_fill(
        context,
        ["doc_id"],
        "page_no",
        ["team", "roster_model", "gam"],
        F.floor(F.col("page_no") / F.lit(page_range)),
    )


def club_pages(carried: DataFrame) -> DataFrame:
    """Pages whose carried team is known and non-empty."""
    return carried.where(F.col("team").isNotNull() & (F.col("team") != ""))


def context_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(carried context of all filtered pages, the pages that belong to a club)."""
    carried = carry_context(page_context(filter_pages(unique_pages(pages))))
    return carried, club_pages(carried)


# --- tables and rows -----------------------------------------------------------


def explode_tables(club: DataFrame, pages: DataFrame) -> DataFrame:
    """Tables of club pages with at least two rows, with their page context."""
    tables = unique_pages(pages).select("doc_id", "page_no", "tables")
    joined = club.join(tables, ["doc_id", "page_no"], "inner")
    return (
        joined.select(
            "doc_id",
            "page_no",
            "team",
            "roster_model",
            "gam",
            F.posexplode("tables").alias("table_idx", "grid"),
        )
        .withColumn("n_rows", F.size("grid"))
        .where(F.col("n_rows") >= 2)
    )


def _probe(row: Column) -> Column:
    """A row's cells upper-cased, nulls as '', joined with single spaces."""
    return F.array_join(F.transform(row, lambda c: F.upper(F.coalesce(c, F.lit("")))), " ")


def detect_header(tables: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Find the header row (row 0, else row 1) and classify the table.

    Adds ``start_row``, ``headers`` (upper-cased, nulls as '') and ``reject``:
    null for roster tables, ``no_header`` or ``no_name`` for the others.
    """
    row0, row1 = F.get("grid", 0), F.get("grid", 1)
    head0 = F.coalesce((F.size(row0) > 0) & _probe(row0).contains(marker), F.lit(False))
    head1 = F.coalesce(_probe(row1).contains(marker), F.lit(False))
    header = F.when(head0, row0).when(head1, row1)
    return (
        tables.withColumn("start_row", F.when(head0, 1).when(head1, 2))
        .withColumn("headers", F.transform(header, lambda c: F.upper(F.coalesce(c, F.lit("")))))
        .withColumn(
            "reject",
            F.when(F.col("start_row").isNull(), F.lit("no_header")).when(
                ~F.array_join("headers", " ").contains("NAME"), F.lit("no_name")
            ),
        )
    )


def resolve_roles(headers: DataFrame) -> DataFrame:
    """Column index of each role. The first ``NAME`` cell names; later cells take
    the first matching role and, within a role, the last such cell wins."""
    h = F.col("headers")
    name_pos = F.array_position(F.transform(h, lambda c: c.contains("NAME")), True)
    out = headers.withColumn("name_idx", F.when(name_pos > 0, (name_pos - 1).cast("int")))

    def role(c: Column, i: Column) -> Column:
        return (
            F.when(i == F.col("name_idx"), F.lit("name"))
            .when(c.contains("DESIGNATION"), F.lit("designation"))
            .when(c.contains("STATUS"), F.lit("status"))
            .when(c.contains("CONTRACT") & c.contains("THRU"), F.lit("contract"))
            .when(c.contains("OPTION"), F.lit("option"))
        )

    def last_index_of(r: str):
        return lambda x, i: F.when(x == r, i)

    out = out.withColumn("__roles", F.transform(h, role))
    for r in ["designation", "status", "contract", "option"]:
        out = out.withColumn(f"{r}_idx", F.array_max(F.transform("__roles", last_index_of(r))).cast("int"))
    return out.drop("__roles").where(F.col("name_idx").isNotNull())


def explode_rows(roles: DataFrame) -> DataFrame:
    """Rows under the header that have a non-blank name cell, name stripped."""
    rows = roles.select(
        "*", F.posexplode("grid").alias("row_idx", "cells")
    ).drop("grid")
    name_cell = F.get(F.col("cells"), F.col("name_idx"))
    return (
        rows.where(F.col("row_idx") >= F.col("start_row"))
        .where(F.col("cells").isNotNull() & (F.size("cells") > F.col("name_idx")))
        .withColumn("name", strip_ws(name_cell))
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
    )


def drop_section_rows(rows: DataFrame, terms: list[str] = SECTION_TERMS) -> DataFrame:
    """Drop rows whose upper-cased name contains a section term."""
    upper = F.upper(F.col("name"))
    hit = F.lit(False)
    for t in terms:
        hit = hit | upper.contains(t)
    return rows.where(~hit)


def _field(idx: str) -> Column:
    cell = F.get(F.col("cells"), F.col(idx))
    return F.when(F.col(idx).isNull(), F.lit("")).otherwise(F.coalesce(strip_ws(cell), F.lit("")))


def extract_fields(rows: DataFrame) -> DataFrame:
    """Designation, status, contract year and option years; '' when absent."""
    return (
        rows.withColumn("roster_designation", _field("designation_idx"))
        .withColumn("current_status", _field("status_idx"))
        .withColumn("contract_thru", _field("contract_idx"))
        .withColumn("option_years", _field("option_idx"))
    )


def category_of(designation: Column, rules=CATEGORY_RULES, default: str = DEFAULT_CATEGORY) -> Column:
    """First rule whose text occurs in the designation (case-sensitive)."""
    expr = None
    for needles, label in rules:
        cond = F.lit(False)
        for n in needles:
            cond = cond | designation.contains(n)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def classify(rows: DataFrame) -> DataFrame:
    return rows.withColumn("category", category_of(F.col("roster_designation")))


# --- whole flow ------------------------------------------------------------------


def player_rows(pages: DataFrame) -> DataFrame:
    """Classified player rows of all pages, with carried context and positions."""
    _, club = context_pages(pages)
    tables = detect_header(explode_tables(club, pages)).where(F.col("reject").isNull())
    return classify(extract_fields(drop_section_rows(explode_rows(resolve_roles(tables)))))


RECORD_COLUMNS = ["doc_id", "page_no", "table_idx", "row_idx", "season", *RECORD_FIELDS]


def roster_records(pages: DataFrame, files: DataFrame, glob: str = ROSTER_GLOB) -> DataFrame:
    """Player records of the documents the glob selects, one per surviving table row.

    Columns: doc_id, page_no, table_idx, row_idx, season and the nine record
    fields, which are never null (missing context becomes '').
    """
    docs = assign_season(select_documents(files, glob)).select("doc_id", "season")
    selected = pages.join(docs.select("doc_id"), "doc_id", "left_semi")
    rows = player_rows(selected).join(docs, "doc_id", "inner")
    return rows.select(
        "doc_id",
        "page_no",
        F.col("table_idx").cast("int").alias("table_idx"),
        F.col("row_idx").cast("int").alias("row_idx"),
        "season",
        F.coalesce("team", F.lit("")).alias("team"),
        "name",
        "roster_designation",
        "current_status",
        "contract_thru",
        "option_years",
        "category",
        F.coalesce("roster_model", F.lit("")).alias("roster_model"),
        F.coalesce("gam", F.lit("")).alias("team_gam_2025"),
    )
