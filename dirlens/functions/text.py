"""Text expressions that reproduce the directory's own string rules on the JVM.

The page rules were written for a browser, so white space, trimming and regular expressions
follow JavaScript semantics. Java regex differs in three ways that matter here, and the
patterns below are written to close them: ``\\s`` misses the no-break space and other Unicode
spaces, ``$`` also matches before a final line break, and ``.`` also stops at U+0085.
``\\d`` and ``\\w`` are ASCII in both, and ``(?i)`` is ASCII case folding in both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript white space and line terminators (String.prototype.trim and regex \s), as text.
JS_SPACE_CHARS = (
    "\t\n\u000b\f\r \u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# The same set as a Java regex class body, and the JavaScript '.' (anything but a line terminator).
WS = r"\t\n\x0B\f\r \xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
DOT = r"[^\n\r\x{2028}\x{2029}]"

# Page patterns in Java syntax, each giving what the directory's JavaScript pattern gives. Where
# a pattern has several beginnings, a look at the next two letters rules out most places first.
RATING_PATTERN = rf"(?i)Rated[{WS}]+([\d.]+)[{WS}]+out[{WS}]+of[{WS}]+5"
PAREN_INT_PATTERN = r"\((\d+)\)"
PRICE_PATTERN = r"\$[\d,]+(?:\.\d{2})?(?:/\w+)?"
REVIEWS_PATTERN = rf"(?i)(\d+)[{WS}]+(?:user[{WS}]+)?reviews?"
PLATFORM_PATTERN = rf"(?i)(?=[POA][LPV])(?:Platform|Operating System|Available on)[:{WS}]+([\w{WS},]+)"
VISITS_PATTERN = rf"(?i)(\d[\d,]+)[{WS}]+visits?"
UPDATED_PATTERN = rf"[Uu]pdated[:{WS}]+(\d{{2}}/\d{{2}}/\d{{4}})"
TARGET_USERS_PATTERN = (
    rf"(?i)(?=[WTI][HAD])(?:Who (?:Uses|is it for)|Target Users?|Ideal for)[:{WS}]+((?:{DOT}*?\n){{1,8}})"
)
CREATOR_PATTERN = rf"(?i)Creat(?:ed by|or)[:{WS}]+([\w{WS}]+?)(?:\n|\z)"

# Category headings lose a leading "AI", a trailing "Tool(s)" and then a trailing "Generator(s)".
HEADING_PREFIX_PATTERN = rf"(?i)^AI[{WS}]+"
HEADING_TOOLS_PATTERN = rf"(?i)[{WS}]+Tools?\z"
HEADING_GENERATORS_PATTERN = rf"(?i)[{WS}]+Generators?\z"

# Score labels read from detail pages, in the order their keys appear in the map.
RATING_LABELS = [
    "Accuracy and Reliability",
    "Ease of Use",
    "Functionality and Features",
    "Performance and Speed",
    "Customization and Flexibility",
    "Data Privacy and Security",
    "Support and Resources",
    "Cost-Efficiency",
    "Integration Capabilities",
    "Overall Score",
]

# Social domains searched on detail pages, in order; the map key is the text before the first dot.
SOCIAL_DOMAINS = [
    "twitter.com",
    "x.com",
    "linkedin.com",
    "youtube.com",
    "instagram.com",
    "github.com",
    "tiktok.com",
    "discord.gg",
    "facebook.com",
    "reddit.com",
]

# Card labels: pricing words (matched as lower-case substrings) and exact badge texts.
PRICING_WORDS = ["free", "freemium", "paid", "contact for pricing", "free trial"]
BADGES = ["Featured", "Editor's Pick", "Popular", "New"]

# Export separators for lists flattened to text.
COMMA = ", "
PIPE = " | "
DPIPE = " || "


def js_trim(col: Column) -> Column:
    """String.prototype.trim: strip JavaScript white space from both ends."""
    return F.trim(col, F.lit(JS_SPACE_CHARS))


def rating_label_pattern(label: str) -> str:
    """Pattern for one score label followed by an optional ':' or '-' and a number."""
    return rf"(?i)\Q{label}\E[{WS}]*[:\-]?[{WS}]*([\d.]+)"


def any_rating_label_pattern() -> str:
    """Pattern for any score label with its number; no two such matches can overlap."""
    first, second = ("".join(sorted({label[i] for label in RATING_LABELS})) for i in (0, 1))
    labels = "|".join(rf"\Q{label}\E" for label in RATING_LABELS)
    return rf"(?i)(?=[{first}][{second}])(?:{labels})[{WS}]*[:\-]?[{WS}]*[\d.]+"


def first_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Group of the leftmost match, or '' when nothing matches (also for a null text)."""
    return F.coalesce(F.regexp_extract(text, pattern, group), F.lit(""))


def title_case(col: Column) -> Column:
    """Hyphens to spaces, then upper-case the first character of every run of ASCII word chars.

    This is the directory's own naming rule; ``initcap`` would also lower-case the rest.
    """
    spaced = F.regexp_replace(col, "-", " ")
    runs = F.regexp_extract_all(spaced, F.lit(r"([A-Za-z0-9_]+|[^A-Za-z0-9_]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^[A-Za-z0-9_]"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def strip_one_hash(col: Column) -> Column:
    """Remove one leading '#', leaving the rest untouched."""
    return F.regexp_replace(col, r"^#", "")


def remove_first_comma(col: Column) -> Column:
    return F.regexp_replace(col, r"^([^,]*),", "$1")


def nonblank_or(col: Column, fallback: Column) -> Column:
    """``col`` unless it is null or '', else ``fallback``."""
    return F.coalesce(F.nullif(col, F.lit("")), fallback)
