"""Analytics over the crawl's own logs: fetch outcomes, run totals, progress, rate, errors, tasks.

A single run can hold a large share of all events, so nothing here windows over a whole
run. Running totals are split into blocks of consecutive ``seq`` values: a window runs
inside each bounded block, block totals are prefix-summed over the (few) blocks of a run,
and the two are added back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dirlens.functions.joins import broadcast_if_small
from dirlens.operators.ranking import with_global_position
from dirlens.site import DEFAULT_SITE, SiteProfile
from dirlens.sources.captures import url_kind

BLOCK = 1 << 16
DETAIL_DONE = ("detail_ok", "detail_failed")


def running_totals(
    df: DataFrame,
    keys: list[str],
    order: str,
    sums: dict[str, Column],
    lasts: dict[str, Column] | None = None,
    block: int = BLOCK,
) -> DataFrame:
    """``df`` plus, per row, totals over the rows of its key with ``order`` at most its own.

    sums:  name -> numeric column; the running sum.
    lasts: name -> column that is null on most rows; the latest non-null value so far.
    """
    lasts = lasts or {}
    b = F.floor(F.col(order) / F.lit(block)).alias("_blk")
    base = df.select("*", b)
    for name, col in {**sums, **lasts}.items():
        base = base.withColumn(f"_v_{name}", col)
    part = keys + ["_blk"]
    inner = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = base
    for name in sums:
        local = local.withColumn(f"_in_{name}", F.sum(f"_v_{name}").over(inner))
    for name in lasts:
        local = local.withColumn(f"_in_{name}", F.last(f"_v_{name}", ignorenulls=True).over(inner))
    totals = base.groupBy(*part).agg(
        *[F.sum(f"_v_{n}").alias(f"_bt_{n}") for n in sums],
        *[F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.col(order))).alias(f"_bt_{n}") for n in lasts],
    )
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(
        *part,
        *[F.coalesce(F.sum(f"_bt_{n}").over(before), F.lit(0)).alias(f"_pr_{n}") for n in sums],
        *[F.last(f"_bt_{n}", ignorenulls=True).over(before).alias(f"_pr_{n}") for n in lasts],
    )
    # Keys may be null (a task without a name is still a task), so match them null-safely.
    renamed = prior.select(*[F.col(c).alias(f"_j_{c}") for c in part], *[c for c in prior.columns if c not in part])
    cond = [local[c].eqNullSafe(renamed[f"_j_{c}"]) for c in part]
    out = local.join(renamed, cond).drop(*[f"_j_{c}" for c in part])
    for n in sums:
        out = out.withColumn(n, F.col(f"_pr_{n}") + F.col(f"_in_{n}"))
    for n in lasts:
        out = out.withColumn(n, F.coalesce(F.col(f"_in_{n}"), F.col(f"_pr_{n}")))
    helper = [c for c in out.columns if c.startswith("_")]
    return out.drop(*helper)


def running_lows(df: DataFrame, keys: list[str], order: str, value: str, name: str, block: int = BLOCK) -> DataFrame:
    """``df`` plus ``name``: the lowest ``value`` over the rows of its key with ``order`` at most its own."""
    rows = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    inner = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = rows.groupBy(*keys, "_blk").agg(F.min(value).alias("_low")).select(
        *[F.col(c).alias(f"_j_{c}") for c in [*keys, "_blk"]], F.min("_low").over(before).alias("_prior")
    )
    local = rows.withColumn("_in", F.min(value).over(inner))
    same = [local[c].eqNullSafe(prior[f"_j_{c}"]) for c in [*keys, "_blk"]]
    return local.join(prior, same).select(*df.columns, F.least("_in", "_prior").alias(name))


# -- fetch outcomes -------------------------------------------------------------------------


def fetch_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Per (run_id, url): ok, not_found or failed, and the retries it took.

    Attempts beyond the retry budget are ignored. The decisive attempt is the first one
    that did not throw (smallest attempt, then earliest ts, then smallest status); 404 is
    not_found and any other status, even 500 or none, is ok. Without one the url failed
    and its retries are the largest remaining attempt. Repeated rows change no minimum or
    maximum, so they need no separate removal.
    """
    within = fetch_log.filter(F.col("attempt") <= F.col("max_retries"))
    agg = within.groupBy("run_id", "url").agg(
        F.min(F.when(F.col("error").isNull(), F.struct("attempt", "ts", "status"))).alias("d"),
        F.max("attempt").alias("last_attempt"),
    )
    outcome = (
        F.when(F.col("d").isNull(), F.lit("failed"))
        .when(F.col("d.status") == 404, F.lit("not_found"))
        .otherwise(F.lit("ok"))
    )
    return agg.select(
        "run_id",
        "url",
        outcome.alias("outcome"),
        F.coalesce(F.col("d.attempt"), F.col("last_attempt")).cast("int").alias("retries"),
    )


def fetch_outcomes_by_kind(outcomes: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Outcome counts and retry sums per run and page kind."""
    return (
        outcomes.withColumn("kind", url_kind(F.col("url"), site)["kind"])
        .groupBy("run_id", "kind", "outcome")
        .agg(F.count(F.lit(1)).alias("urls"), F.sum("retries").cast("bigint").alias("retries"))
    )


# -- run totals ----------------------------------------------------------------------------


def _is(kind: str | tuple[str, ...]) -> Column:
    kinds = (kind,) if isinstance(kind, str) else kind
    return F.col("kind").isin(*kinds)


def run_counters(events: DataFrame) -> list[Column]:
    """The additive counters of a run, as aggregate expressions."""
    return [
        F.coalesce(F.sum(F.when(_is("category_done"), F.col("n"))), F.lit(0)).cast("bigint").alias("tools"),
        F.count_if(_is("category_done")).cast("bigint").alias("finished_slugs"),
        F.count_if(_is("page_done")).cast("bigint").alias("listing_pages"),
        F.count_if(_is(DETAIL_DONE)).cast("bigint").alias("details"),
        F.count_if(_is("detail_failed")).cast("bigint").alias("failures"),
        F.count_if(_is("retry")).cast("bigint").alias("retries"),
        F.count_if(_is("error")).cast("bigint").alias("errors"),
    ]


COUNTER_COLUMNS = ["tools", "finished_slugs", "listing_pages", "details", "failures", "retries", "errors"]


def run_summary(events: DataFrame) -> DataFrame:
    """One row per run: latest phase, counters, the latest totals and the duration."""
    def latest_total(kind: str) -> Column:
        return F.coalesce(F.max_by(F.col("n"), F.when(_is(kind), F.col("seq"))), F.lit(0)).cast("bigint")

    agg = events.groupBy("run_id").agg(
        F.max_by("phase", "seq").alias("phase"),
        *run_counters(events),
        latest_total("categories_total").alias("categories_total"),
        latest_total("details_total").alias("details_total"),
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end"))
    minutes = F.floor(micros / F.lit(60_000_000))
    seconds = F.floor((micros - minutes * F.lit(60_000_000)) / F.lit(1_000_000))
    return agg.select(
        "run_id",
        "phase",
        *COUNTER_COLUMNS,
        "categories_total",
        "details_total",
        minutes.cast("bigint").alias("minutes"),
        seconds.cast("bigint").alias("seconds"),
    )


def _pct(done: Column, total: Column) -> Column:
    """Whole percentage rounded half up (exact integer arithmetic); 0 without a total."""
    return F.when(F.coalesce(total, F.lit(0)) <= 0, F.lit(0)).otherwise(
        F.floor((done * 200 + total) / (total * 2))
    ).cast("bigint")


def run_progress(events: DataFrame, block: int = BLOCK) -> DataFrame:
    """Listing and detail completion percentages at every event of a run."""
    running = running_totals(
        events.select("run_id", "seq", "kind", "n"),
        ["run_id"],
        "seq",
        sums={
            "cats_done": _is("category_done").cast("long"),
            "details_done": _is(DETAIL_DONE).cast("long"),
        },
        lasts={
            # In a struct, so that a latest total without a number counts as no total.
            "cats_total": F.when(_is("categories_total"), F.struct("n")),
            "details_total": F.when(_is("details_total"), F.struct("n")),
        },
        block=block,
    )
    return running.select(
        "run_id",
        "seq",
        _pct(F.col("cats_done"), F.col("cats_total.n")).alias("listing_pct"),
        _pct(F.col("details_done"), F.col("details_total.n")).alias("detail_pct"),
    )


def run_throughput(events: DataFrame, block: int = BLOCK) -> DataFrame:
    """Elapsed seconds since the run's start and the live rate at every event."""
    starts = events.groupBy("run_id").agg(F.min("ts").alias("start"))
    running = running_totals(
        events.select("run_id", "seq", "ts", "phase", "kind", "n"),
        ["run_id"],
        "seq",
        sums={
            "details_done": _is(DETAIL_DONE).cast("long"),
            "tools_done": F.when(_is("category_done"), F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)),
        },
        block=block,
    )
    elapsed = F.timestamp_diff("MILLISECOND", F.col("start"), F.col("ts")) / F.lit(1000.0)
    # One row for each run: broadcast within the bound, so that a large run's events stay put.
    with_elapsed = running.join(broadcast_if_small(starts), "run_id").withColumn("elapsed", elapsed.cast("double"))
    rate = (
        F.when(F.col("elapsed") < 1, F.lit(0.0))
        .when(F.col("phase") == "details", F.col("details_done") / F.col("elapsed"))
        .otherwise(F.col("tools_done") / F.col("elapsed"))
    )
    return with_elapsed.select("run_id", "seq", "elapsed", rate.cast("double").alias("rate"))


def recent_errors(events: DataFrame, n: int = 10, width: int = 54) -> DataFrame:
    """The n latest error rows of each run, oldest first, messages cut to ``width``.

    The rank filter lets Spark keep only n rows per run on each task before the shuffle.
    """
    errors = events.filter(_is("error")).select("run_id", "seq", "message")
    latest = errors.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("seq")))
    ).filter(F.col("_rn") <= n)
    ranked = latest.withColumn("rank", F.row_number().over(Window.partitionBy("run_id").orderBy("seq")))
    return ranked.select(
        "run_id",
        "seq",
        F.col("rank").cast("int").alias("rank"),
        F.substring("message", 1, width).alias("message"),
    )


def open_tasks(events: DataFrame, n: int = 4, block: int = BLOCK) -> DataFrame:
    """Tasks started and not ended per run: the last n names and how many more there are.

    An end closes the oldest open task of its name and does nothing when none is open.
    With x = +1 per start and -1 per end and S the running sum per name, the ignored ends
    are exactly the drops below zero, so the final open count is S_last - min(0, min S),
    and the open tasks are the latest that many starts of the name.
    """
    tasks = events.filter(_is(("task_start", "task_end"))).select("run_id", "seq", "name", "kind")
    is_start = _is("task_start").cast("long")
    running = running_totals(
        tasks,
        ["run_id", "name"],
        "seq",
        sums={"level": F.when(_is("task_start"), F.lit(1)).otherwise(F.lit(-1)).cast("long"), "start_rank": is_start},
        block=block,
    )
    per_name = running.groupBy("run_id", "name").agg(
        F.sum(F.when(_is("task_start"), F.lit(1)).otherwise(F.lit(-1))).alias("final"),
        F.min("level").alias("lowest"),
        F.count_if(_is("task_start")).alias("starts"),
    )
    per_name = per_name.withColumn("open", F.col("final") - F.least(F.lit(0), F.col("lowest")))
    per_name = per_name.withColumnRenamed("run_id", "_run").withColumnRenamed("name", "_name")
    open_starts = (
        running.filter(_is("task_start"))
        .join(per_name, (F.col("run_id") == F.col("_run")) & F.col("name").eqNullSafe(F.col("_name")))
        .filter(F.col("start_rank") > F.col("starts") - F.col("open"))
        .select("run_id", "seq", "name")
    )
    shown = open_starts.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("seq")))
    ).filter(F.col("_rn") <= n)
    names = shown.groupBy("run_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "name"))), lambda s: s["name"]).alias("names")
    )
    counts = open_starts.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_open"))
    runs = tasks.select("run_id").distinct()
    return (
        runs.join(names, "run_id", "left")
        .join(counts, "run_id", "left")
        .select(
            "run_id",
            F.coalesce(F.col("names"), F.array().cast("array<string>")).alias("names"),
            F.greatest(F.coalesce(F.col("n_open"), F.lit(0)) - F.lit(n), F.lit(0)).cast("bigint").alias("overflow"),
        )
    )


def task_durations(events: DataFrame, block: int = BLOCK) -> DataFrame:
    """How long each finished task took, and its rank among the run's tasks of that phase.

    An end closes the oldest open task of its name and does nothing when none is open. With
    ``level`` the starts minus the ends so far of a name, the ends that found no task are the
    drops of its lowest value below zero. So the k-th end that did close a task closed the
    k-th start of the name, and both meet in one aggregation.
    """
    tasks = events.filter(_is(("task_start", "task_end"))).select("run_id", "seq", "name", "kind", "phase", "ts")
    start = _is("task_start")
    level = F.when(start, F.lit(1)).otherwise(F.lit(-1)).cast("long")
    counted = running_totals(tasks, ["run_id", "name"], "seq", {"level": level, "starts": start.cast("long")}, block=block)
    lows = running_lows(counted, ["run_id", "name"], "seq", "level", "lowest", block)
    closed = F.col("starts") - F.col("level") + F.least(F.lit(0), F.col("lowest"))
    paired = (
        lows.withColumn("nth", F.when(start, F.col("starts")).otherwise(closed))
        .groupBy("run_id", "name", "nth")
        .agg(
            F.min(F.when(start, F.struct("seq", "ts", "phase"))).alias("s"),
            # An ignored end repeats the number of the one before it, which comes first.
            F.min(F.when(~start, F.struct("seq", "ts"))).alias("e"),
        )
        .filter(F.col("s").isNotNull() & F.col("e").isNotNull())
        .select(
            "run_id",
            F.col("s.seq").alias("start_seq"),
            F.col("e.seq").alias("end_seq"),
            "name",
            F.col("s.phase").alias("phase"),
            (F.timestamp_diff("MICROSECOND", F.col("s.ts"), F.col("e.ts")) / F.lit(1e6)).alias("seconds"),
        )
    )
    # A run can hold a large share of all tasks: rank all of them at once, then count from
    # the first of each run and phase.
    ranked = with_global_position(paired, [F.col("run_id"), F.col("phase"), F.desc("seconds"), F.col("start_seq")])
    firsts = ranked.groupBy(F.col("run_id").alias("_run"), F.col("phase").alias("_phase")).agg(F.min("position").alias("_first"))
    same = F.col("run_id").eqNullSafe(F.col("_run")) & F.col("phase").eqNullSafe(F.col("_phase"))
    return ranked.join(broadcast_if_small(firsts), same).select(
        "run_id", "start_seq", "end_seq", "name", "phase", "seconds", (F.col("position") - F.col("_first") + 1).alias("slow_rank")
    )


def fetch_capture_audit(fetch_log: DataFrame, captures: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per url of either table: its fetch outcomes over all runs, its stored captures, and whether it was lost.

    A url is lost when some run fetched it but no usable capture (html, status not 404) is
    stored. Both tables are reduced to counts and added up, so no join meets a hot url.
    """
    counts = ["ok_runs", "not_found_runs", "failed_runs", "captures", "usable"]

    def counted(df: DataFrame, **given: Column) -> DataFrame:
        return df.select("url", *[given.get(c, F.lit(False)).cast("long").alias(c) for c in counts])

    fetched = counted(
        fetch_outcomes(fetch_log),
        ok_runs=F.col("outcome") == "ok",
        not_found_runs=F.col("outcome") == "not_found",
        failed_runs=F.col("outcome") == "failed",
    )
    usable = F.col("html").isNotNull() & (F.col("status").isNull() | (F.col("status") != 404))
    once = captures.select("page_id", "url", usable.alias("ok")).dropDuplicates(["page_id"])
    stored = counted(once, captures=F.lit(True), usable=F.col("ok"))
    totals = fetched.unionByName(stored).groupBy("url").agg(*[F.sum(c).alias(c) for c in counts])
    lost = (F.col("ok_runs") > 0) & (F.col("usable") == 0)
    return totals.select("url", url_kind(F.col("url"), site)["kind"].alias("kind"), *counts, lost.alias("lost"))


# -- the same results as SQL statements --------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect) over the raw tables, used by the
# tests to check the Spark plans above, which are shaped for scale rather than clarity.

FETCH_OUTCOMES_SQL = """
WITH f AS (
    SELECT DISTINCT run_id, url, attempt, max_retries, ts, status, error
    FROM fetch_log WHERE attempt <= max_retries
), decisive AS (
    SELECT run_id, url, attempt, status
    FROM f WHERE error IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, url ORDER BY attempt, ts, status NULLS FIRST) = 1
), keys AS (
    SELECT run_id, url, max(attempt) AS last_attempt FROM f GROUP BY run_id, url
)
SELECT k.run_id, k.url,
       CASE WHEN d.url IS NULL THEN 'failed'
            WHEN d.status = 404 THEN 'not_found'
            ELSE 'ok' END AS outcome,
       CAST(coalesce(d.attempt, k.last_attempt) AS INTEGER) AS retries
FROM keys k LEFT JOIN decisive d ON d.run_id = k.run_id AND d.url = k.url
"""

FETCH_OUTCOMES_BY_KIND_SQL = """
WITH o AS ({fetch_outcomes}), p AS (
    SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
           CASE WHEN regexp_matches(url, '^[^#]*[?]')
                THEN regexp_extract(url, '^[^?#]*[?]([^#]*)', 1) END AS q
    FROM o
), k AS (
    SELECT *, CASE
        WHEN regexp_matches(path, '^/ai-tools/?$') THEN 'index'
        WHEN regexp_matches(path, '^/ai-tools/[^/]+$')
             AND (q IS NULL OR regexp_matches(q, '^page=[0-9]+$')) THEN 'listing'
        WHEN contains(url, '/tool/') THEN 'detail'
        ELSE 'other' END AS kind
    FROM p
)
SELECT run_id, kind, outcome, count(*) AS urls, CAST(sum(retries) AS BIGINT) AS retries
FROM k GROUP BY run_id, kind, outcome
""".replace("{fetch_outcomes}", FETCH_OUTCOMES_SQL)

RUN_SUMMARY_SQL = """
WITH latest_total AS (
    SELECT run_id, kind, n FROM run_events
    WHERE kind IN ('categories_total', 'details_total')
    QUALIFY row_number() OVER (PARTITION BY run_id, kind ORDER BY seq DESC) = 1
), agg AS (
    SELECT run_id,
           arg_max(phase, seq) AS phase,
           CAST(coalesce(sum(n) FILTER (WHERE kind = 'category_done'), 0) AS BIGINT) AS tools,
           count(*) FILTER (WHERE kind = 'category_done') AS finished_slugs,
           count(*) FILTER (WHERE kind = 'page_done') AS listing_pages,
           count(*) FILTER (WHERE kind IN ('detail_ok', 'detail_failed')) AS details,
           count(*) FILTER (WHERE kind = 'detail_failed') AS failures,
           count(*) FILTER (WHERE kind = 'retry') AS retries,
           count(*) FILTER (WHERE kind = 'error') AS errors,
           epoch_us(max(ts)) - epoch_us(min(ts)) AS micros
    FROM run_events GROUP BY run_id
)
SELECT a.run_id, a.phase, a.tools, a.finished_slugs, a.listing_pages, a.details, a.failures,
       a.retries, a.errors,
       CAST(coalesce(c.n, 0) AS BIGINT) AS categories_total,
       CAST(coalesce(d.n, 0) AS BIGINT) AS details_total,
       CAST(a.micros // 60000000 AS BIGINT) AS minutes,
       CAST((a.micros - (a.micros // 60000000) * 60000000) // 1000000 AS BIGINT) AS seconds
FROM agg a
LEFT JOIN latest_total c ON c.run_id = a.run_id AND c.kind = 'categories_total'
LEFT JOIN latest_total d ON d.run_id = a.run_id AND d.kind = 'details_total'
"""

RUN_PROGRESS_SQL = """
WITH r AS (
    SELECT run_id, seq,
           count(*) FILTER (WHERE kind = 'category_done') OVER w AS cats_done,
           last_value(CASE WHEN kind = 'categories_total' THEN coalesce(n, 0) END IGNORE NULLS) OVER w AS cats_total,
           count(*) FILTER (WHERE kind IN ('detail_ok', 'detail_failed')) OVER w AS details_done,
           last_value(CASE WHEN kind = 'details_total' THEN coalesce(n, 0) END IGNORE NULLS) OVER w AS details_total
    FROM run_events
    WINDOW w AS (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT run_id, seq,
       CAST(CASE WHEN coalesce(cats_total, 0) <= 0 THEN 0
                 ELSE (cats_done * 200 + cats_total) // (cats_total * 2) END AS BIGINT) AS listing_pct,
       CAST(CASE WHEN coalesce(details_total, 0) <= 0 THEN 0
                 ELSE (details_done * 200 + details_total) // (details_total * 2) END AS BIGINT) AS detail_pct
FROM r
"""

RUN_THROUGHPUT_SQL = """
WITH r AS (
    SELECT run_id, seq, phase,
           (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY run_id))) // 1000 / 1000.0 AS elapsed,
           count(*) FILTER (WHERE kind IN ('detail_ok', 'detail_failed')) OVER w AS details_done,
           coalesce(sum(CASE WHEN kind = 'category_done' THEN n END) OVER w, 0) AS tools_done
    FROM run_events
    WINDOW w AS (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT run_id, seq, CAST(elapsed AS DOUBLE) AS elapsed,
       CAST(CASE WHEN elapsed < 1 THEN 0.0
                 WHEN phase = 'details' THEN details_done / elapsed
                 ELSE tools_done / elapsed END AS DOUBLE) AS rate
FROM r
"""

RECENT_ERRORS_SQL = """
WITH latest AS (
    SELECT run_id, seq, message FROM run_events WHERE kind = 'error'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) <= 10
)
SELECT run_id, seq,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY seq) AS INTEGER) AS rank,
       substring(message, 1, 54) AS message
FROM latest
"""

OPEN_TASKS_SQL = """
WITH t AS (
    SELECT run_id, seq, name, CASE WHEN kind = 'task_start' THEN 1 ELSE -1 END AS x
    FROM run_events WHERE kind IN ('task_start', 'task_end')
), s AS (
    SELECT *,
           sum(x) OVER w AS level,
           sum(CASE WHEN x = 1 THEN 1 ELSE 0 END) OVER w AS start_rank
    FROM t
    WINDOW w AS (PARTITION BY run_id, name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), per_name AS (
    SELECT run_id, name, sum(x) - least(0, min(level)) AS open,
           count(*) FILTER (WHERE x = 1) AS starts
    FROM s GROUP BY run_id, name
), open_starts AS (
    SELECT s.run_id, s.seq, s.name
    FROM s JOIN per_name p ON p.run_id = s.run_id AND p.name IS NOT DISTINCT FROM s.name
    WHERE s.x = 1 AND s.start_rank > p.starts - p.open
), shown AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn FROM open_starts
)
SELECT r.run_id,
       coalesce((SELECT list(name ORDER BY seq) FROM shown s
                 WHERE s.run_id = r.run_id AND s.rn <= 4), []) AS names,
       CAST(greatest((SELECT count(*) FROM open_starts o WHERE o.run_id = r.run_id) - 4, 0) AS BIGINT)
           AS overflow
FROM (SELECT DISTINCT run_id FROM t) r
"""

RUN_COUNTERS_SQL = """
SELECT run_id, tools, finished_slugs, listing_pages, details, failures, retries, errors
FROM ({run_summary})
""".replace("{run_summary}", RUN_SUMMARY_SQL)
