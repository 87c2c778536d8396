"""Column functions for article text, timestamps and URLs.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen; none of them needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.split()`` and ``str.strip()`` treat as
# whitespace (``str.isspace()``), as a Java regex character-class body.
# U+00A0 and U+3000 are in the set; U+200B (zero-width space) is not.
PY_WHITESPACE = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

_STRIP = f"^[{PY_WHITESPACE}]+|[{PY_WHITESPACE}]+\\z"
_WORD = f"[^{PY_WHITESPACE}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """``str.strip()``: remove leading and trailing whitespace of the Python set."""
    return F.regexp_replace(_col(c), _STRIP, "")


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts 1); null stays null."""
    return F.length(_col(c)).cast("long")


def word_count(c: Column | str) -> Column:
    """``len(s.split())``: maximal runs of non-whitespace; '' and blank give 0."""
    return F.regexp_count(_col(c), F.lit(_WORD)).cast("long")


def has_text(c: Column | str) -> Column:
    """True when the value is non-null and holds a non-whitespace character."""
    return _col(c).isNotNull() & _col(c).rlike(f"[^{PY_WHITESPACE}]")


def clean_title(c: Column | str, max_chars: int = 200) -> Column:
    """Strip Python whitespace, then keep the first ``max_chars`` code points."""
    return F.substring(py_strip(c), 1, max_chars)


def canonical_url(c: Column | str) -> Column:
    """The URL without its ``#fragment`` (everything from the first '#')."""
    return F.substring_index(_col(c), "#", 1)


def url_host(c: Column | str) -> Column:
    """Lower-cased host part of a URL; null when it has no scheme and host.

    Only the start of the URL is read, so spaces, ``|`` or a bare ``%`` further on
    do no harm, and hosts may hold ``_``.
    """
    host = F.regexp_extract(_col(c), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def iso_text(ts: Column | str) -> Column:
    """ISO-8601 text of a naive timestamp, as Python's ``isoformat()`` writes it:
    ``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` unless the microseconds are zero."""
    full = F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def iso_to_timestamp(c: Column | str) -> Column:
    """Read ISO-8601 text (with or without fraction) as ``TIMESTAMP_NTZ``."""
    return _col(c).try_cast("timestamp_ntz")


def session_id(prefix: str, ts: Column | str) -> Column:
    """Crawl session id: ``prefix`` followed by the start second ``yyyyMMdd_HHmmss``."""
    return F.concat(F.lit(prefix), F.date_format(_col(ts), "yyyyMMdd_HHmmss"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, with microseconds, as a double."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)).cast("double") / 1_000_000.0


def has_non_ascii(c: Column | str) -> Column:
    """True when the text holds a code point above U+007F."""
    return _col(c).rlike(r"[^\x{00}-\x{7F}]")


_EPOCH_TEXT = "1970-01-01 00:00:00"


def ntz_to_instant(c: Column | str) -> Column:
    """A naive timestamp as the instant with the same wall-clock reading in UTC.

    Event-time operators (watermarks, windows) need ``TIMESTAMP``; this
    conversion is exact and ignores the session time zone, so hourly windows
    stay aligned to the naive clock and no DST gap can shift a value.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_TEXT).cast("timestamp_ntz"), _col(c))
    return F.timestamp_micros(micros)


def instant_to_ntz(c: Column | str) -> Column:
    """Inverse of ``ntz_to_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.lit(_EPOCH_TEXT).cast("timestamp_ntz"))
