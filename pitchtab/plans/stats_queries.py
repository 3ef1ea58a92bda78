"""Named statistics-page queries over a folder of stored tables.

Each function takes a session and the folder holding ``stat_pages`` and
returns a DataFrame keyed by ``fetch_id`` (or by corpus-wide keys for the
catalog queries). Pages are parsed once per distinct body, and its fetches
take the results from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtab.operators import glossary as G
from pitchtab.operators import page_history as H
from pitchtab.operators import page_parse as PP
from pitchtab.operators import refetch_changes as RC
from pitchtab.operators import stat_tables as ST
from pitchtab.operators import stats_extract as SE
from pitchtab.operators.form_breaks import form_levels, rates
from pitchtab.operators.page_layouts import page_layouts, table_names
from pitchtab.operators.roster_status import status_at_fetch
from pitchtab.operators.squad_sums import squad_sums
from pitchtab.plans import roster_queries, stats_job
from pitchtab.session import cut_lineage, run_dir
from pitchtab.sources import tables


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.stat_pages(spark, base_dir)


def _fetches(spark: SparkSession, base_dir: str, with_table_tag: bool = False) -> DataFrame:
    f = PP.usable_fetches(_pages(spark, base_dir))
    if with_table_tag:
        f = f.where(PP.mentions_table("html"))
    return f


def _parsed(
    spark: SparkSession, base_dir: str, with_table_tag: bool = False, with_tables: bool = True, with_tips: bool = True
) -> DataFrame:
    """Parsed bodies, each with the fetches that carry it as ``body_key``.

    The fetches' keys are stored, so that pages are read once to tell their bodies apart and once for the parse.
    """
    f = _fetches(spark, base_dir, with_table_tag)
    return PP.parse_shared(f, cut_lineage(PP.fetch_keys(f)), with_tables, with_tips)


# --- page scans ------------------------------------------------------------------------


def stat_page_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.usable_pages(_pages(spark, base_dir)).select(
        "fetch_id", "url", "season", F.lower("topic").alias("topic"), "fetched_at",
        F.length("html").cast("long").alias("n_chars"),
    )


def table_tag_count(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pages(spark, base_dir).where(F.col("html").isNotNull())
    counted = p.select("fetch_id", F.regexp_count(F.lower("html"), F.lit("<table")).cast("int").alias("n_tags"))
    return counted.where(F.col("n_tags") > 0)


def stat_page_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.size_quantiles(stat_page_scan(spark, base_dir))


def stat_page_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.change_log(_pages(spark, base_dir))


def stat_page_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.latest_upsert_from_tables(spark, base_dir)


# --- tables ------------------------------------------------------------------------------


def _tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.explode_tables(ST.annotate(_parsed(spark, base_dir, with_tips=False)))


def stat_table_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.per_fetch(_tables(spark, base_dir)).select(
        "fetch_id", "table_idx", "n_header_rows", "n_rows", "n_cols", "header", "rows"
    )


def cell_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir).select("body_key", "table_idx", F.posexplode("rows").alias("row_idx", "r"))
    cells = t.select("body_key", "table_idx", "row_idx", F.posexplode("r").alias("col_idx", "v"))
    return PP.per_fetch(
        cells.select(
            "body_key", "table_idx", F.col("row_idx").cast("int"), F.col("col_idx").cast("int"),
            ST.normalize_cell(F.col("v")).alias("value"),
        )
    )


def header_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir).select("body_key", "table_idx", F.posexplode("names").alias("col_idx", "raw_name"))
    return PP.per_fetch(t.select("body_key", "table_idx", F.col("col_idx").cast("int"), "raw_name"))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.per_fetch(
        _tables(spark, base_dir).select("body_key", "table_idx", "n_rows", "n_cols", "has_player", "has_squad")
    )


def _selected(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = _parsed(spark, base_dir, with_table_tag=True, with_tips=False)
    return ST.selected_tables(parsed)


def stat_table_select(spark: SparkSession, base_dir: str) -> DataFrame:
    sel = _selected(spark, base_dir)
    return PP.per_fetch(sel.select("body_key", "table_idx", "n_rows", "n_cols"))


def _cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = _parsed(spark, base_dir, with_table_tag=True, with_tips=False)
    return ST.cleaned_tables(parsed)


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = _parsed(spark, base_dir, with_table_tag=True)
    return SE.labelled_columns(parsed)


def embedded_header_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _cleaned(spark, base_dir)
    rows = t.select("body_key", F.posexplode("kept").alias("row_idx", "k"))
    out = rows.select(
        "body_key", F.col("row_idx").cast("int"), F.col("k.source_row_idx").cast("int").alias("source_row_idx"), "k.cells"
    )
    return PP.per_fetch(out)


def stats_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    t = _cleaned(spark, base_dir)
    rows = t.select("body_key", F.posexplode(F.slice("kept", 1, n)).alias("row_idx", "k"))
    return PP.per_fetch(rows.select("body_key", F.col("row_idx").cast("int"), "k.cells"))


def column_type_infer(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _cleaned(spark, base_dir)
    types = t.select("body_key", F.posexplode(ST.infer_types(F.col("norm_rows"), F.col("n_cols"))).alias("col_idx", "dtype"))
    return PP.per_fetch(types.select("body_key", F.col("col_idx").cast("int"), "dtype"))


def column_name_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _cleaned(spark, base_dir)
    return PP.per_fetch(ST.column_catalog(t))


def column_label_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = _labelled(spark, base_dir)
    return PP.per_fetch(labelled.select("body_key", "col_idx", "clean_name", "label"))


def stats_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = _parsed(spark, base_dir, with_table_tag=True)
    compact = SE.compact_tables(parsed)
    out = compact.select(
        "body_key", F.size("norm_rows").cast("long").alias("n_rows"), "labels", "n_definitions"
    )
    return PP.per_fetch(out)


def unlabelled_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = F.arrays_zip(F.col("clean_names").alias("name"), F.col("defined").alias("defined"))
    missing = F.transform(F.filter(columns, lambda c: c["defined"].isNull()), lambda c: c["name"])
    tables = SE.labelled_tables(_parsed(spark, base_dir, with_table_tag=True))
    out = tables.select("body_key", F.size("clean_names").alias("n_columns"), missing.alias("missing"))
    n_labelled = (F.col("n_columns") - F.size("missing")).alias("n_labelled")
    return PP.per_fetch(out.select("body_key", "n_columns", n_labelled, "missing"))


# --- glossary ------------------------------------------------------------------------------


def page_text_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = _parsed(spark, base_dir, with_tables=False, with_tips=False)
    return PP.per_fetch(parsed.select("body_key", "text"))


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = _parsed(spark, base_dir, with_tables=False, with_tips=False)
    return G.text_pairs(parsed)


def glossary_pair_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = _pairs(spark, base_dir)
    return PP.per_fetch(pairs)


def glossary_truncate(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = _pairs(spark, base_dir)
    return PP.per_fetch(pairs.withColumn("label", G.truncate_label(F.col("label"))))


def glossary_phrase_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = _pairs(spark, base_dir)
    return PP.per_fetch(G.cleaned_pairs(pairs))


def glossary_text_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = _pairs(spark, base_dir)
    return PP.per_fetch(G.text_entries(G.cleaned_pairs(pairs)))


def tooltip_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = _parsed(spark, base_dir, with_tables=False)
    return PP.per_fetch(G.tooltips(parsed).select("body_key", "pos", "abbrev", "raw_label"))


def tooltip_strip_markup(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = _parsed(spark, base_dir, with_tables=False)
    tips = G.tooltips(parsed).where(F.col("raw_label").isNotNull())
    return PP.per_fetch(tips)


def _glossary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = _parsed(spark, base_dir, with_tables=False)
    return G.page_glossary(parsed)


def page_glossary(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _glossary_rows(spark, base_dir)
    return PP.per_fetch(rows)


def glossary_corpus_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct definitions with the number of fetches carrying each.

    Fetches are first reduced to one row per body (count, earliest fetch),
    so the join multiplies nothing."""
    f = _fetches(spark, base_dir)
    keys = cut_lineage(f.select("fetch_id", "fetched_at", "body_key"))
    per_body = keys.groupBy("body_key").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.min("fetched_at").alias("first_seen")
    )
    rows = G.page_glossary(PP.parse_bodies(f, keys, with_tables=False))
    return (
        rows.join(per_body, "body_key", "inner")
        .groupBy("abbrev", "label", "source")
        .agg(F.sum("n_fetches").alias("n_fetches"), F.min("first_seen").alias("first_seen"))
    )


def glossary_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _glossary_rows(spark, base_dir)
    distinct = rows.select("abbrev", "label").distinct()
    return (
        distinct.groupBy("abbrev")
        .agg(F.count(F.lit(1)).alias("n_labels"), F.array_sort(F.collect_list("label")).alias("labels"))
        .where(F.col("n_labels") >= 2)
    )


def glossary_label_heavy_hitters(spark: SparkSession, base_dir: str, support: float = 0.0075) -> DataFrame:
    """Labels carried by at least ``support`` of all glossary rows of all fetches.

    Counts are exact (partial aggregation per body, then per label), which is
    within any error bound an approximate answer allows; the threshold sits
    between the must-return and must-not-return supports.
    """
    parsed = _parsed(spark, base_dir, with_tables=False)
    rows = G.page_glossary(parsed).withColumn("n_fetches", F.size("body_key"))
    # Stored, as the total and the answer both read the counts.
    counts = cut_lineage(rows.groupBy("label").agg(F.sum("n_fetches").alias("n_approx")))
    total = counts.agg(F.sum("n_approx")).first()[0] or 0
    return counts.where(F.col("n_approx") >= F.lit(float(total) * support)).select("label", "n_approx")


# --- whole job ----------------------------------------------------------------------------


def stats_page_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole stats job; writes its CSV files and quarantine list under a fresh run folder."""
    root = run_dir(spark, "stats-job")
    return stats_job.run_from_tables(spark, base_dir, f"{root}/csv", f"{root}/rejected").cells


def stats_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats_job.run_from_tables(spark, base_dir, run_dir(spark, "stats-csv")).exported


def stats_archive_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turn the newest usable fetch of each season and topic into that season's archive file."""
    return stats_job.publish_archive(_pages(spark, base_dir), run_dir(spark, "archive"))


def _player_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fetches whose page has a player table with rows, and these tables."""
    fetches = _fetches(spark, base_dir, with_table_tag=True)
    index = cut_lineage(fetches.select("url", "fetch_id", "fetched_at", "body_key"))
    cleaned = ST.cleaned_tables(PP.parse_bodies(fetches, index)).select("body_key", "names", "player_idx", "norm_rows")
    # Stored before the filter, which would otherwise clean every table a second time.
    cleaned = cut_lineage(cleaned).where(F.size("norm_rows") > 0)
    return index.join(cleaned.select("body_key"), "body_key", "left_semi"), cleaned


def stats_refetch_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players whose statistics were added, removed or revised from one fetch of a page to the next."""
    with_rows, cleaned = _player_tables(spark, base_dir)
    return RC.changed_rows(H.with_previous_fetch(with_rows), RC.known_rows(cleaned))


def player_form_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The levels at which each player's rates stood over successive fetches of a page."""
    with_rows, cleaned = _player_tables(spark, base_dir)
    same = H.with_previous_fetch(with_rows).where(F.col("body_key") == F.col("prev_body_key"))
    changed = with_rows.join(same.select("fetch_id"), "fetch_id", "left_anti")
    return form_levels(changed, rates(RC.known_rows(cleaned)))


def stat_page_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table layout of every fetched page, and what changed since the url's previous fetch."""
    fetches = _fetches(spark, base_dir)
    index = cut_lineage(fetches.select("fetch_id", "url", "fetched_at", "body_key"))
    return page_layouts(index, table_names(ST.annotate(PP.parse_bodies(fetches, index))))


def stats_team_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players' statistics summed by squad, beside the squad table of the same page."""
    fetches = PP.usable_fetches(tables.squad_pages(spark, base_dir)).where(PP.mentions_table("html"))
    return PP.fan_out(PP.fetch_keys(fetches), squad_sums(cut_lineage(PP.parse_bodies(fetches)))).drop("body_key")


def player_status_at_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player row of a fetched page with the roster status in force at that time."""
    index, results = stats_job.read_pages(_pages(spark, base_dir))
    history = roster_queries.roster_player_history(spark, base_dir)
    return status_at_fetch(index.where(F.col("reason").isNull()), results.where(F.col("reason").isNull()), history)


def stats_rejected_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats_job.run_from_tables(spark, base_dir, None).rejected


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------

STAT_PAGE_SCAN_SQL = r"""
SELECT fetch_id, url, season, lower(topic) AS topic, fetched_at, CAST(length(html) AS BIGINT) AS n_chars
FROM stat_pages
WHERE status_code = 200 AND html IS NOT NULL AND html <> ''
"""

TABLE_TAG_COUNT_SQL = r"""
SELECT fetch_id, CAST(len(regexp_extract_all(lower(html), '<table')) AS INTEGER) AS n_tags
FROM stat_pages
WHERE html IS NOT NULL AND len(regexp_extract_all(lower(html), '<table')) > 0
"""

STAT_PAGE_CHANGE_LOG_SQL = r"""
WITH ok AS (
    SELECT url, fetch_id, fetched_at, html FROM stat_pages
    WHERE status_code = 200 AND html IS NOT NULL AND html <> ''
), w AS (
    SELECT url, fetch_id, fetched_at, html,
           lag(fetch_id) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS prev_fetch_id,
           lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS prev_fetched_at,
           lag(html) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS prev_html
    FROM ok
)
SELECT url, fetch_id, fetched_at, prev_fetch_id, prev_fetched_at
FROM w
WHERE prev_fetch_id IS NOT NULL AND html <> prev_html
"""

STAT_PAGE_LATEST_UPSERT_SQL = r"""
WITH ok AS (
    SELECT * FROM stat_pages WHERE status_code = 200 AND html IS NOT NULL AND html <> ''
), w AS (
    SELECT *,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
           count(*) OVER (PARTITION BY url) AS n,
           lead(html) OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS prev_html
    FROM ok
)
SELECT url, fetch_id, fetched_at, season, topic, CAST(n AS BIGINT) AS n_fetches,
       CASE WHEN prev_html IS NULL THEN NULL ELSE html <> prev_html END AS html_changed
FROM w WHERE rn = 1
"""

REFERENCE_SQL = {
    "stat_page_scan": STAT_PAGE_SCAN_SQL,
    "table_tag_count": TABLE_TAG_COUNT_SQL,
    "stat_page_change_log": STAT_PAGE_CHANGE_LOG_SQL,
    "stat_page_latest_upsert": STAT_PAGE_LATEST_UPSERT_SQL,
}


# --- further reports -------------------------------------------------------------------------


def stat_page_fetch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch outcomes per topic and status: how often the crawler was blocked or got nothing.

    Outcome is ``ok`` (200 with a body), ``empty`` (no body), ``blocked``
    (403 or 503) or ``failed`` (anything else). Topic is lower-cased.
    """
    p = _pages(spark, base_dir)
    outcome = (
        F.when((F.col("status_code") == 200) & F.col("html").isNotNull() & (F.col("html") != ""), F.lit("ok"))
        .when(F.col("html").isNull() | (F.col("html") == ""), F.lit("empty"))
        .when(F.col("status_code").isin(403, 503), F.lit("blocked"))
        .otherwise(F.lit("failed"))
    )
    return p.groupBy(F.lower("topic").alias("topic"), "status_code", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def stats_typed_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extracted cells with their column's inferred type and, for numbers, the value as double.

    Types are inferred per page body from the kept, normalised cells, then
    attached to each fetch's cells; the cell text itself is unchanged.
    """
    parsed = _parsed(spark, base_dir, with_table_tag=True)
    types = ST.infer_types(F.col("norm_rows"), F.col("n_cols"))
    extracted = PP.per_fetch(SE.compact_tables(parsed).withColumn("dtypes", types))
    rows = extracted.select("fetch_id", "labels", "dtypes", F.posexplode("norm_rows").alias("row_idx", "r"))
    cells = rows.select(
        "fetch_id", F.col("row_idx").cast("int"), "labels", "dtypes", F.posexplode("r").alias("col_idx", "value")
    )
    dtype = F.get(F.col("dtypes"), F.col("col_idx"))
    return cells.select(
        "fetch_id",
        "row_idx",
        F.col("col_idx").cast("int"),
        F.get(F.col("labels"), F.col("col_idx")).alias("column_name"),
        dtype.alias("dtype"),
        "value",
        F.when(dtype.isin("long", "double"), F.col("value").try_cast("double")).alias("value_double"),
    )
