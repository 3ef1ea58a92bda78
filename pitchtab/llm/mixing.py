"""Mix sources of documents to target weights.

Every source gets a share of all words. A share above a source's own size is met by repeating
its documents: each is first taken a whole number of times, and the rest is drawn by Pareto order
sampling: documents are ranked by their random odds divided by their inclusion odds, and taken in
that order until the share is met. A document that no longer fits is passed over, and the next ones are tried.
Where more than half of a source is wanted, the documents to leave out are found in the same way, from the other end of the
order; so a document that makes up half of its source stands in no one's way. Everything is decided by comparing a document's rank with
a few numbers of its source, so a source of any size is mixed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchtab.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Documents ranked together where the last place is settled.
DOCUMENTS_PER_BIN = 512
#: Filling ends once a source lacks no more than this share of its target.
NEAR = 0.002


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    text = F.coalesce(text, F.lit(""))
    # A word ends where white space or the end of the text follows.
    return F.length(F.regexp_replace(F.concat(text, F.lit(" ")), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]++|[\x20\x09-\x0D]++", "w")).cast(
        "long"
    ) - F.when(F.concat(text, F.lit(" ")).rlike(r"\A[\x20\x09-\x0D]"), 1).otherwise(0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row (``source``, ``source_size``) per source.

    Sources in code-point order, null last, weigh ``weights``, repeating. Together the targets
    come to the sum of all sizes. None exceeds ``max_repeats`` times its source's size: the excess
    goes to the others by weight. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.select(
        "*",
        F.element_at(F.array(*map(F.lit, weights)), place + 1).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("cap"),
    )
    # Sources reach their caps in the order of cap per weight. Those before a source are full; the
    # rest share what is left by weight. The first source whose share is below its cap sets the level.
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / sharing)
    settled = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return level.select(
        "source", "source_size", F.least("cap", F.coalesce(settled, F.lit(float("inf"))) * F.col("weight")).alias("target")
    )


def _rank(key: Column, share: Column, size: Column, mean_size: Column, seed: int) -> Column:
    """Random odds of a document divided by its inclusion odds; the inverse where ``share`` is above one half.

    The inclusion odds are those of the share that the source still needs, higher for shorter
    documents, so that many documents rather than a few long ones fill it.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    inclusion = share / (1 - share) * F.sqrt(mean_size / size)
    rank = u / (1 - u) / inclusion
    return F.when(share > 0.5, 1 / rank).otherwise(rank)


def _bin(rank: Column, bins: Column) -> Column:
    return F.least(F.floor(rank / (1 + rank) * bins), bins - 1)


def plan_mix(
    df: DataFrame,
    key: Column,
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """One row per source: its ``source_size``, ``target``, and what decides about its documents.

    ``repeats``: whole copies of every document; ``share``, ``mean_size``: for the ranks; ``bins``: bins of ranks.
    Picked are documents of up to ``limit`` words in the bins between ``after`` and ``before`` of one of
    ``taken``, and those with a rank in ``fitting``. They are taken once more or,
    where ``share`` is above one half, all others are.
    """
    docs = cut_lineage(
        df.select(F.col(source_col).alias("source"), key.alias("key"), count_words(F.col(text_col)).alias("size"))
    )
    totals = docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum((F.col("size") > 0).cast("long")).alias("n")
    )
    sizes = totals.select("source", "source_size", "n")
    targets = source_targets(sizes.select("source", "source_size"), weights, max_repeats)
    ratio = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    plan = cut_lineage(
        targets.withColumnRenamed("source", "s")
        .join(sizes.select("source", "n"), F.col("s").eqNullSafe(F.col("source")))
        .select(
            "source",
            "source_size",
            "target",
            F.coalesce(F.floor(ratio + 1e-12), F.lit(0)).alias("repeats"),
            F.greatest(ratio - F.floor(ratio + 1e-12), F.lit(0.0)).alias("share"),
            (F.col("source_size") / F.greatest(F.col("n"), F.lit(1))).alias("mean_size"),
            F.greatest(F.ceil(F.col("n") / DOCUMENTS_PER_BIN), F.lit(1)).alias("bins"),
        )
    )
    same_source = F.col("source").eqNullSafe(F.col("p_source"))
    named = plan.select(*[F.col(c).alias(f"p_{c}") for c in plan.columns]).where("p_share > 0")
    rank = _rank(F.col("key"), F.col("p_share"), F.col("size"), F.col("p_mean_size"), seed)
    ranked = (
        docs.where("size > 0")
        .join(named, same_source)
        .select("source", "size", rank.alias("rank"), "p_bins")
        .withColumn("bin", _bin(F.col("rank"), F.col("p_bins")))
    )
    ranked = cut_lineage(ranked)
    state = named.select(
        F.col("p_source").alias("s"),
        (F.least("p_share", 1 - F.col("p_share")) * F.col("p_source_size")).alias("missing"),
        F.col("p_target").alias("target"),
        F.lit(-1).cast("long").alias("after"),
        F.array().cast(f"array<{_TAKEN}>").alias("taken"),
        F.array().cast("array<double>").alias("fitting"),
    )
    finished, state = None, cut_lineage(state)
    # Most sources are full after one round; another follows where a long document left a gap.
    while not state.isEmpty():
        filled = cut_lineage(_fill(ranked, state))
        done = filled.where(~F.col("open")).select("s", "taken", "fitting")
        finished = done if finished is None else finished.unionByName(done)
        state = filled.where("open").drop("open")
    if finished is None:
        finished = state.select("s", "taken", "fitting")
    return cut_lineage(plan.join(finished, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"))


_TAKEN = "struct<after:bigint,before:bigint,limit:double>"


def _fill(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """Take documents in the order of their ranks, up to the bin where the ``missing`` words are met, and fill that bin.

    Documents longer than what is missing are passed over. ``open`` tells whether to go on behind that bin.
    """
    fits = F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") > F.col("after")) & (F.col("size") <= F.col("lacking"))
    wanted = state.select("s", "after", F.col("missing").alias("lacking"))
    tried = ranked.join(wanted, fits)
    # Words per bin of ranks, added up in order of rank, tell the bin in which the share is met.
    so_far = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    last_bin = (
        tried.groupBy("source", "bin", "lacking")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
        .where("before <= lacking")
        .groupBy("source")
        .agg(F.max(F.struct("bin", "before")).alias("last"))
        .select(F.col("source").alias("b_source"), F.col("last.bin").alias("b_bin"), F.col("last.before").alias("before"))
    )
    # There, documents are taken in order of rank as long as they fit into the words still missing.
    in_bin = tried.join(last_bin, F.col("source").eqNullSafe(F.col("b_source")) & (F.col("bin") == F.col("b_bin")))
    kind = "struct<missing:double,ranks:array<double>>"
    fill = in_bin.groupBy("source", "bin").agg(
        F.first(F.col("lacking") - F.col("before")).alias("room"),
        F.sort_array(F.collect_list(F.struct("rank", "size"))).alias("docs"),
    )
    fitting = F.aggregate(
        "docs",
        F.struct("room", F.array().alias("ranks")).cast(kind),
        lambda acc, d: F.when(
            d["size"] <= acc["missing"],
            F.struct(
                (acc["missing"] - d["size"]).alias("missing"), F.concat(acc["ranks"], F.array(d["rank"])).alias("ranks")
            ).cast(kind),
        ).otherwise(acc),
    )
    filled = fill.select("source", F.col("bin").alias("last"), fitting.alias("found"))
    found = F.col("last").isNotNull()
    span = F.struct(F.col("after"), F.col("last").alias("before"), F.col("missing").alias("limit")).cast(_TAKEN)
    return state.join(filled, F.col("s").eqNullSafe(F.col("source")), "left").select(
        "s",
        F.coalesce("found.missing", "missing").alias("missing"),
        "target",
        F.coalesce("last", "after").alias("after"),
        F.when(found, F.concat("taken", F.array(span))).otherwise(F.col("taken")).alias("taken"),
        F.when(found, F.concat("fitting", "found.ranks")).otherwise(F.col("fitting")).alias("fitting"),
        (found & (F.col("found.missing") > NEAR * F.col("target"))).alias("open"),
    )


def mix_sources(
    df: DataFrame,
    key: Column | None = None,
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """``df`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    ``size`` counts words; a document without words is never taken (0 copies) and null text has
    none. ``key`` identifies a row (by default ``doc_id``); rows with the same key and size share
    their fate. A null source is a source. Columns with these names are replaced. The draw
    depends on ``seed``, keys and sizes alone, so reruns agree.
    """
    key = F.col("doc_id") if key is None else key
    plan = plan_mix(df, key, source_col, text_col, weights, max_repeats, seed)
    plan = plan.select(*[F.col(c).alias(f"__{c}") for c in plan.columns])
    own = [c for c in df.columns if c.lower() not in ("size", "source_size", "target", "copies")]
    sized = df.select(*own, key.alias("__key"), count_words(F.col(text_col)).alias("size"))
    rank = _rank(F.col("__key"), F.col("__share"), F.col("size"), F.col("__mean_size"), seed)
    bin_of = _bin(F.col("__rank"), F.col("__bins"))
    between = F.exists("__taken", lambda t: (t["after"] < bin_of) & (bin_of < t["before"]) & (F.col("size") <= t["limit"]))
    picked = F.coalesce(between | F.array_contains("__fitting", F.col("__rank")), F.lit(False))
    chosen = (F.col("__share") > 0) & (picked != (F.col("__share") > 0.5))
    return (
        sized.join(plan, F.col(source_col).eqNullSafe(F.col("__source")))
        .withColumn("__rank", F.when((F.col("size") > 0) & (F.col("__share") > 0), rank))
        .select(
            *own,
            "size",
            F.col("__source_size").alias("source_size"),
            F.col("__target").alias("target"),
            F.when(F.col("size") == 0, 0)
            .otherwise(F.col("__repeats") + F.coalesce(chosen, F.lit(False)).cast("long"))
            .cast("long")
            .alias("copies"),
        )
    )
