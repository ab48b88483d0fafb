"""Keep the structured-data blocks that parse as JSON, with JSON.parse's strictness.

Spark's own JSON parsers accept trailing text after a value and reject duplicate keys,
both unlike a browser, so validity is checked with Python's strict parser in an
Arrow-batched pandas UDF. It only sees the short ld+json block texts, never whole pages.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reject_constant(name: str):
    raise ValueError(name)


# A string, or a bracket outside strings.
PIECES = re.compile(r'("(?:[^"\\]|\\.)*"|[\[\]{}])', re.DOTALL)


def _load(text: str) -> None:
    json.loads(text, parse_constant=_reject_constant, parse_int=str)  # numbers of any length


def _load_nested(text: str) -> None:
    """Check JSON nested too deeply for the parser: innermost brackets first, each then read as a 0."""
    open_parts = [[]]
    for piece in PIECES.split(text):
        if piece in ("[", "{"):
            open_parts.append([piece])
        elif piece in ("]", "}"):
            _load("".join(open_parts.pop()) + piece)
            if not open_parts:
                raise ValueError("closing bracket without an opening one")
            open_parts[-1].append(" 0 ")
        else:
            open_parts[-1].append(piece)
    if len(open_parts) > 1:
        raise ValueError("opening bracket without a closing one")
    _load("".join(open_parts[0]))


def is_json(text: str | None) -> bool:
    """True when ``text`` is one JSON value (NaN and Infinity are not JSON)."""
    if text is None:
        return False
    try:
        try:
            _load(text)
        except RecursionError:
            _load_nested(text)
    except ValueError:
        return False
    return True


@F.pandas_udf(T.ArrayType(T.StringType()))
def _valid_blocks(blocks: pd.Series) -> pd.Series:
    return blocks.map(lambda arr: None if arr is None else [b for b in arr if is_json(b)])


def valid_json_blocks(blocks: Column) -> Column:
    """The blocks of an array<string> that parse as JSON, order kept."""
    return _valid_blocks(blocks)
