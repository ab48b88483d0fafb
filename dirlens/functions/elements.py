"""Column expressions over a parsed page's element array.

Elements are stored in document order, so element ``i`` has ``node_id`` ``i`` and its
descendants are exactly the elements ``node_id + 1 .. end_id``. With that numbering the
usual DOM navigation becomes array arithmetic that never leaves the page's own row:

    descendants   slice(elements, node_id + 2, end_id - node_id)
    first match   get(filter(...), 0)
    by node id    get(elements, id)
    ancestors     filter(slice(elements, 1, node_id), a -> a.end_id >= node_id)
    text content  substring(text, ts + 1, te - ts), decoded

The page text is UTF-8 bytes and ``ts``/``te`` are byte offsets, so cutting out one
element's text costs its own length, wherever the element sits in the page.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dirlens.functions.text import js_trim


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is evaluated once.

    Spark does not share repeated subexpressions inside lambda functions, so an element
    found by a search and then read several times (null test, start, end) would repeat the
    search for every read. Binding it to a lambda variable evaluates it once.
    """
    return F.get(F.transform(F.array(value), body), 0)


def text_of(text: Column, el: Column) -> Column:
    """An element's text content: its byte slice of the page text, decoded."""
    return F.substring(text, el["ts"] + 1, el["te"] - el["ts"]).cast("string")


def trimmed_text_of(text: Column, el: Column) -> Column:
    return js_trim(text_of(text, el))


def descendants(elements: Column, el: Column) -> Column:
    return F.slice(elements, el["node_id"] + 2, el["end_id"] - el["node_id"])


def ancestors(elements: Column, el: Column) -> Column:
    """Ancestors of ``el``, outermost first; the last one is the parent."""
    return F.filter(
        F.slice(elements, 1, F.greatest(el["node_id"], F.lit(0))),
        lambda a: a["end_id"] >= el["node_id"],
    )


def nearest_ancestor_id(elements: Column, el: Column, wanted: Callable[[Column], Column]) -> Column:
    """node_id of the closest ancestor of ``el`` for which ``wanted`` holds, or -1.

    Walks up the parent links one level per step, so it costs the element's depth rather
    than a scan of everything before it in the page.
    """
    start = F.struct(el["parent_id"].alias("cur"), F.lit(-1).alias("found"))

    def step(acc, _):
        cur = acc["cur"]
        node = F.get(elements, cur)
        searching = (acc["found"] < 0) & (cur >= 0)
        hit = searching & F.coalesce(wanted(node), F.lit(False))
        return F.struct(
            F.when(searching & ~hit, node["parent_id"]).otherwise(F.lit(-1)).alias("cur"),
            F.when(hit, cur).otherwise(acc["found"]).alias("found"),
        )

    steps = F.sequence(F.lit(0), F.greatest(el["depth"], F.lit(0)))
    return F.aggregate(steps, start, step)["found"]


def first_children(elements: Column, tag: str) -> Column:
    """At each element's place, the node_id of its first direct ``tag`` child; null, or past the end, without one.

    The children are put in order of their parents once, so a page costs its own length.
    """
    children = F.transform(
        F.filter(elements, lambda e: e["tag"] == tag),
        lambda e: F.struct(e["parent_id"].alias("parent_id"), e["node_id"].alias("node_id")),
    )

    def placed(ordered):
        def up_to(child, i):
            gap = child["parent_id"] - F.coalesce(F.get(ordered, i - 1)["parent_id"], F.lit(-1))
            nulls = F.array_repeat(F.lit(None).cast("int"), gap - 1)
            return F.concat(nulls, F.array_repeat(child["node_id"], F.least(gap, F.lit(1))))

        return F.flatten(F.transform(ordered, up_to))

    return let(F.sort_array(children), placed)


def by_id(elements: Column, node_id: Column) -> Column:
    """Element with the given node id, or null for -1 / out of range."""
    return F.when(node_id >= 0, F.get(elements, node_id))


def first(arr: Column) -> Column:
    return F.get(arr, 0)


def last(arr: Column) -> Column:
    return F.get(arr, F.size(arr) - 1)


def attr(el: Column, name: str) -> Column:
    return el["attrs"][name]


def has_class_part(el: Column, part: str) -> Column:
    """``[class*="part"]``: the raw class attribute contains ``part`` (case-sensitive)."""
    return F.coalesce(attr(el, "class").contains(part), F.lit(False))


def href_contains(el: Column, marker: str) -> Column:
    """``a[href*="marker"]``: an anchor whose raw href contains ``marker``."""
    return (el["tag"] == "a") & F.coalesce(attr(el, "href").contains(marker), F.lit(False))


def body_text(text: Column, elements: Column) -> Column:
    """Text content of the first ``body`` element, or of the whole page without one."""
    return let(
        first(F.filter(elements, lambda e: e["tag"] == "body")),
        lambda body: F.when(body.isNull(), text.cast("string")).otherwise(text_of(text, body)),
    )
