"""Turning a raw language-model reply into a risk score.

A reply counts as a number when, after removing outer white space, it is a whole
number as Python's ``int`` reads text: an optional sign, decimal digits of any
script, single underscores between digits, leading zeros allowed.  Anything
else (decimals, fractions, words, prose containing a number, numbers beyond the
32-bit range, empty text, a failed call) falls back to the neutral score.

The parse runs as JVM expressions.  The two character tables it needs, white
space and decimal digits of every script, are generated from the Unicode
database by rule rather than listed by hand.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.schemas import FALLBACK_SCORE

OK = "ok"
OUT_OF_RANGE = "out_of_range"
FALLBACK = "fallback"
SKIPPED = "skipped"

SCORE_MIN = 1
SCORE_MAX = 10


def _java_class(chars: str) -> str:
    return "[" + "".join(f"\\x{{{ord(c):X}}}" for c in chars) + "]"


def _whitespace() -> str:
    # Every code point Python's str.strip() removes.
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


def _decimal_digits() -> tuple[str, str]:
    # Every code point with a decimal digit value (Unicode category Nd), mapped to ASCII.
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


# The generated tables: white space that stripping removes, and the decimal digits
# of every script with the ASCII digit each one stands for.
WHITESPACE = _whitespace()
DIGITS_FROM, DIGITS_TO = _decimal_digits()

_WS = _java_class(WHITESPACE)
_OUTER_WS = f"^{_WS}+|{_WS}+$"
_WHOLE_NUMBER = r"^[+-]?[0-9]+(_[0-9]+)*$"


def strip_outer_whitespace(text) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, _OUTER_WS, "")


def reply_number(reply_text) -> Column:
    """The whole number a reply states, or null when it states none (or overflows int)."""
    col = F.col(reply_text) if isinstance(reply_text, str) else reply_text
    ascii_text = F.translate(strip_outer_whitespace(col), DIGITS_FROM, DIGITS_TO)
    digits = F.regexp_replace(ascii_text, "_", "")
    return F.when(ascii_text.rlike(_WHOLE_NUMBER), digits.try_cast("int"))


def parse_reply(reply_text, error) -> Column:
    """struct(score int, status string) for one reply; see the module docstring."""
    err = F.col(error) if isinstance(error, str) else error
    number = reply_number(reply_text)
    usable = err.isNull() & number.isNotNull()
    score = F.when(usable, number).otherwise(F.lit(FALLBACK_SCORE))
    status = (
        F.when(~usable, F.lit(FALLBACK))
        .when(number.between(SCORE_MIN, SCORE_MAX), F.lit(OK))
        .otherwise(F.lit(OUT_OF_RANGE))
    )
    return F.struct(score.cast("int").alias("score"), status.alias("status"))
