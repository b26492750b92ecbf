"""Page URL parsing: ``scheme://[userinfo@]host[:port]path[?query][#fragment]``.

Spark's ``parse_url`` is not used: it refuses spaces in paths and bare ``%`` in
queries, drops ports from the host and decodes ``+`` as a space.  Here the
components are cut with one regular expression and the path is decoded with
``try_url_decode`` after protecting ``+``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_analytics.functions.text import blank

URL_PARTS = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?[^#]*)?(#.*)?$"
CONTROL_CHARS = r"[\x00-\x1f\x7f]"
BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
REPLACEMENT_CHAR = "�"


def _count(text: Column, needle: str) -> Column:
    """Occurrences of a literal in a string."""
    return (F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / F.lit(len(needle))


def with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    """Add ``url_ok``, ``origin``, ``url_host`` and ``url_path`` for the page
    URL in ``url_col`` (null read as '').

    ``url_ok`` is false when the text holds an ASCII control character, a
    ``%`` outside the query not followed by two hex digits, a non-numeric
    port, or a path that decodes to invalid UTF-8; the other three are then
    null.  Relative and empty URLs give origin ``://`` and host ``''``.

    Each stage is its own projection so that every regular expression runs
    once per row.
    """
    text = blank(F.col(url_col))
    staged = df.withColumns(
        {
            "_url_text": text,
            "_url_scheme": F.regexp_extract(text, URL_PARTS, 1),
            "_url_authority": F.regexp_extract(text, URL_PARTS, 3),
            "_url_raw_path": F.regexp_extract(text, URL_PARTS, 4),
            "_url_fragment": F.regexp_extract(text, URL_PARTS, 6),
        }
    )
    staged = staged.withColumns(
        {
            "_url_host": F.regexp_extract(F.col("_url_authority"), r"(?s)^(?:.*@)?(.*)$", 1),
            "_url_decoded": F.try_url_decode(F.replace(F.col("_url_raw_path"), F.lit("+"), F.lit("%2B"))),
            "_url_flaw": F.col("_url_text").rlike(CONTROL_CHARS)
            | F.concat_ws("", "_url_authority", "_url_raw_path", "_url_fragment").rlike(BAD_ESCAPE),
        }
    )
    host = F.col("_url_host")
    bracket_suffix = F.regexp_extract(host, r"(?s)^\[[^\]]*\](.*)$", 1)
    plain_port = F.regexp_extract(host, r"(?s):([^:]*)$", 1)
    bad_port = F.when(host.startswith("["), ~bracket_suffix.rlike(r"^(?::[0-9]*)?$")).otherwise(
        host.contains(":") & ~plain_port.rlike(r"^[0-9]*$")
    )
    # try_url_decode turns malformed UTF-8 into U+FFFD; more replacement
    # characters than the raw text spells out means the bytes were invalid.
    raw = F.col("_url_raw_path")
    spelled = _count(raw, REPLACEMENT_CHAR) + _count(F.upper(raw), "%EF%BF%BD")
    bad_utf8 = F.coalesce(_count(F.col("_url_decoded"), REPLACEMENT_CHAR) > spelled, F.lit(False))
    staged = staged.withColumn(
        "url_ok", ~(F.col("_url_flaw") | bad_port | bad_utf8 | F.col("_url_decoded").isNull())
    )
    ok = F.col("url_ok")
    return staged.withColumns(
        {
            "origin": F.when(ok, F.concat(F.lower(F.col("_url_scheme")), F.lit("://"), host)),
            "url_host": F.when(ok, host),
            "url_path": F.when(ok, F.col("_url_decoded")),
        }
    ).drop(*[c for c in staged.columns if c.startswith("_url_")])
