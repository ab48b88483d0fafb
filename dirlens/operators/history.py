"""How captured pages change over time: what could be read each week, and versions of tool pages.

Both read every usable capture of a page, superseded ones included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirlens.operators.cards import CARD_FIELDS
from dirlens.operators.details import DETAIL_TYPES
from dirlens.operators.ranking import with_global_position
from dirlens.operators.runs import BLOCK, running_totals


def week_of(time: Column) -> Column:
    """The Monday of a time's week."""
    day = time.cast("date")
    return F.date_sub(day, F.weekday(day))


def field_fill_rates(facts: DataFrame) -> DataFrame:
    """Per week, page source and field: how many pages or cards there were and how many had the field.

    ``facts`` holds the page facts of listing and detail captures. Weeks start on Monday. A
    detail or card field is filled unless it is null, empty text, or an empty list or map;
    the field 'cards' of listing pages is filled by at least one card. All counts of a page
    are summed in one aggregation of one row per week.
    """
    week = week_of(F.col("fetched_at"))
    detail, listing = F.col("kind") == "detail", F.col("kind") == "listing"

    def filled(value: Column, data_type: str) -> Column:
        return F.coalesce(value != "" if data_type == "string" else F.size(value) > 0, F.lit(False))

    def getter(field: str):
        return lambda card: card[field]

    cards = F.when(listing, F.col("cards"))
    n_cards = F.coalesce(F.when(listing, F.size(cards)), F.lit(0))
    counts = [("listing", "cards", listing.cast("long"), (n_cards > 0).cast("long"))]
    for field, data_type in DETAIL_TYPES.items():
        counts.append(("detail", field, detail.cast("long"), (detail & filled(F.col(f"detail.{field}"), data_type)).cast("long")))
    for field in CARD_FIELDS:
        with_field = F.coalesce(F.size(F.filter(F.transform(cards, getter(field)), lambda v: filled(v, "string"))), F.lit(0))
        counts.append(("card", field, n_cards.cast("long"), F.when(listing, with_field).otherwise(F.lit(0)).cast("long")))
    sums = facts.groupBy(week.alias("week")).agg(
        *[F.sum(total).alias(f"t{i}") for i, (_, _, total, _) in enumerate(counts)],
        *[F.sum(full).alias(f"f{i}") for i, (_, _, _, full) in enumerate(counts)],
    )
    rows = F.array(*[
        F.struct(F.lit(source).alias("source"), F.lit(field).alias("field"), F.col(f"t{i}").alias("total"), F.col(f"f{i}").alias("filled"))
        for i, (source, field, _, _) in enumerate(counts)
    ])
    return sums.select("week", F.inline(rows)).filter(F.col("total") > 0).withColumn("share", F.col("filled") / F.col("total"))


HISTORY_FIELDS = ["overall_rating", "detail_review_count", "prices_found"]


def tool_page_history(facts: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per version of each tool page: a run of captures with equal rating, review count and prices.

    ``facts`` holds the page facts of detail captures. One url can have a large share of all
    captures, so none is put in a window of its own: captures get global positions, each is
    compared with the one before it, and changes are counted in blocks.
    """
    captures = facts.select("url", "fetched_at", "page_id", F.struct(*[F.col(f"detail.{f}") for f in HISTORY_FIELDS]).alias("state"))
    placed = with_global_position(captures, [F.col("url"), F.col("fetched_at"), F.col("page_id")])
    before = placed.select((F.col("position") + 1).alias("position"), F.col("url").alias("_url"), F.col("state").alias("_state"))
    same = F.col("url").eqNullSafe(F.col("_url")) & F.col("state").eqNullSafe(F.col("_state")) & F.col("_url").isNotNull()
    marked = placed.join(before, "position", "left").select("url", "fetched_at", "position", "state", (~same).cast("long").alias("is_new"))
    versions = (
        running_totals(marked, ["url"], "position", {"version": F.col("is_new")}, block=block)
        .groupBy("url", "version")
        .agg(F.min(F.struct("position", "fetched_at", "state")).alias("first"), F.count(F.lit(1)).alias("captures"))
        .select("url", "version", F.col("first.fetched_at").alias("valid_from"), "captures", "first.state.*")
        .checkpoint()
    )
    following = versions.select("url", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["url", "version"], "left").select(
        "url", F.col("version").cast("int").alias("version"), "valid_from", "valid_to", "captures", *HISTORY_FIELDS
    )


def markup_changes(pages: DataFrame) -> DataFrame:
    """Per week and page kind, the share of captures with each element pattern, beside the week before.

    ``pages`` holds kind, fetched_at and ``patterns`` of every capture. The week before is the
    kind's previous week with captures; patterns that vanished since then are listed with 0 pages.
    """
    dated = pages.select(week_of(F.col("fetched_at")).alias("week"), "kind", "patterns").checkpoint()
    by_week = Window.partitionBy("kind").orderBy("week")  # one row per week
    weeks = dated.groupBy("kind", "week").agg(F.count(F.lit(1)).alias("total")).select(
        "kind", "week", "total", F.lag("total").over(by_week).alias("previous_total"), F.lead("week").over(by_week).alias("next_week")
    ).checkpoint()
    counts = dated.select("kind", "week", F.explode("patterns").alias("pattern")).groupBy("kind", "week", "pattern").agg(F.count(F.lit(1)).alias("pages"))
    # Each count stands in its own week, and in the next as the previous one.
    places = F.array(
        F.struct(F.col("week"), F.col("pages"), F.lit(0).cast("long").alias("previous_pages")),
        F.struct(F.col("next_week").alias("week"), F.lit(0).cast("long").alias("pages"), F.col("pages").alias("previous_pages")),
    )
    moved = counts.join(weeks.select("kind", "week", "next_week"), ["kind", "week"]).select("kind", "pattern", F.inline(places))
    summed = moved.filter(F.col("week").isNotNull()).groupBy("kind", "week", "pattern").agg(
        F.sum("pages").alias("pages"), F.sum("previous_pages").alias("previous_pages")
    )
    return summed.join(weeks, ["kind", "week"]).select(
        "week", "kind", "pattern", "total", "pages", (F.col("pages") / F.col("total")).alias("share"),
        (F.col("previous_pages") / F.col("previous_total")).alias("previous_share"),
    )


#: Registers of a distinct-count summary, as a power of two: estimates err by about 0.8%.
SUMMARY_SIZE = 14


def weekly_summaries(listed: DataFrame) -> DataFrame:
    """One mergeable summary of the distinct tool URLs of each category and week in ``listed`` (category, fetched_at, url)."""
    week = week_of(F.col("fetched_at")).alias("week")
    return listed.groupBy("category", week).agg(F.hll_sketch_agg("url", SUMMARY_SIZE).alias("summary"))


def category_reach(summaries: DataFrame) -> DataFrame:
    """About how many different tools each category listed in every span between two of its weeks, from summaries alone."""
    starts = summaries.select("category", F.col("week").alias("from_week"))
    spans = starts.join(summaries, "category").filter(F.col("week") >= F.col("from_week"))
    so_far = Window.partitionBy("category", "from_week").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select(
        "category", "from_week", F.col("week").alias("to_week"), F.hll_sketch_estimate(F.hll_union_agg("summary").over(so_far)).alias("tools")
    )
