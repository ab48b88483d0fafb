"""Score labels and other phrases of detail pages, in texts made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from dirlens.functions.text import RATING_LABELS
from dirlens.operators.details import detail_struct
from dirlens.sources.pages import parse_pages

PHRASES = {
    "platform": r"(?:Platform|Operating System|Available on)[:\s]+([\w\s,]+)",
    "last_updated": r"(?-i:(?:Last\s+)?[Uu]pdated)[:\s]+(\d{2}/\d{2}/\d{4})",
    "target_users": r"(?:Who (?:Uses|is it for)|Target Users?|Ideal for)[:\s]+((?:.*?\n){1,8})",
    "creator": r"(?:Created by|Creator)[:\s]+([\w\s]+?)(?:\n|\Z)",
}


def first(pattern: str, text: str) -> str:
    found = re.search(pattern, text, re.IGNORECASE | re.ASCII)
    return found[1].strip() if found else ""


def test_phrases_are_found_as_if_each_were_searched_alone(spark):
    made = random.Random(7)
    words = [*RATING_LABELS, *(label.upper() for label in RATING_LABELS), "Support", "Overall", "Ease of", "4.5", "3", "..", ":", "-", " ", " ", "\n", "\n"]
    words += ["Platform", "available ON", "Operating system", "Last ", "Updated", "updated", "UPDATED", "01/02/2026", "Who uses", "who is it for"]
    words += ["Target user", "Ideal for", "created by", "Creator", "Web", ", "]
    texts = ["".join(made.choice(words) for _ in range(made.randint(1, 60))) for _ in range(1500)]
    pages = parse_pages(spark.createDataFrame([(str(i), f"<body>{text}") for i, text in enumerate(texts)], "url string, html string"))
    fields = detail_struct(F.col("text"), F.col("elements"), ["rating_dimensions", *PHRASES])
    for row in pages.select("url", fields.alias("found")).collect():
        text = texts[int(row.url)]
        scores = {label: first(rf"{label}\s*[:\-]?\s*([\d.]+)", text) for label in RATING_LABELS}
        assert row.found.rating_dimensions == {label: score for label, score in scores.items() if score}, text
        assert {name: row.found[name] for name in PHRASES} == {name: first(pattern, text)[:500] for name, pattern in PHRASES.items()}, text
