"""String helpers: list splitting and the three name-splitting styles.

All are native Column expressions, so they stay inside whole-stage code generation or, for the
array lambdas, at least inside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() and str.strip() understand it: ASCII white space, the
# C0 separators 0x1C-0x1F, NEL, NO-BREAK SPACE and the Unicode space separators.
WS = "[\\s\\x1c-\\x1f\\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
NON_WS = "[^\\s\\x1c-\\x1f\\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def split_items(col: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty items (Python's ``str.split(sep)``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(sep), -1)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (Python's ``str.strip()``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def ws_tokens(col: Column | str) -> Column:
    """Runs of non-white-space characters (Python's ``str.split()``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(f"{NON_WS}+"), 0)


def first_and_rest(col: Column | str) -> tuple[Column, Column]:
    """First white-space run and the following runs joined by single spaces.

    ``'  Ann   van  Dyke '`` gives ``('Ann', 'van Dyke')``; a one-word name gives an empty rest.
    """
    tokens = ws_tokens(col)
    first = F.coalesce(F.get(tokens, 0), F.lit(""))
    rest = F.array_join(F.filter(tokens, lambda x, i: i > 0), " ")
    return first, rest


def last_comma_first(col: Column | str) -> tuple[Column, Column]:
    """Split ``'Last, First'`` once at the first white-space run after any leading white space.

    Returns ``(last, first)``: ``last`` is the part before the run with every comma removed,
    ``first`` the rest, trailing white space kept, null when empty. ``'Van Dyke, Ann'`` gives
    ``('Van', 'Dyke, Ann')``.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.regexp_extract(c, f"^{WS}*({NON_WS}+)", 1)
    rest = F.regexp_extract(c, f"(?s)^{WS}*{NON_WS}+{WS}+(.*)$", 1)
    last = F.when(head != "", F.regexp_replace(head, ",", ""))
    first = F.when(rest != "", rest)
    return last, first


def first_space_split(col: Column | str) -> tuple[Column, Column]:
    """Strip, then split on single spaces: first piece, and the other pieces joined by spaces.

    A double space leaves a leading space in the rest; no space gives an empty rest.
    """
    s = strip_ws(col)
    pos = F.instr(s, " ")
    first = F.when(pos > 0, F.substring_index(s, " ", 1)).otherwise(s)
    rest = F.when(pos > 0, s.substr(pos + 1, F.length(s))).otherwise(F.lit(""))
    return first, rest
