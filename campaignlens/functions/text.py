"""Text helpers: URL host names and personalisation markers in subjects."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignlens.functions.mailing import ascii_lower


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(c) -> Column:
    """Host of a URL: text after the first ``://`` up to ``/``, ``?``, ``#`` or ``:``.

    ASCII letters are lower-cased so that host case never splits a group;
    null when the text has no ``://``.
    """
    link = _col(c)
    host = F.regexp_extract(link, r"(?s)^.*?://([^/?#:]*)", 1)
    return F.when(link.contains("://"), ascii_lower(host))


def subject_marker_names(c) -> Column:
    """Distinct marker names of a subject, as an array.

    A marker is the text between ``{{`` and the next ``}}``, scanning left to
    right without overlap.  Its name is cut at the first ``|``, trimmed of
    blanks and ASCII-lower-cased.  An unclosed ``{{`` gives no marker.
    """
    subject = _col(c)
    inner = F.regexp_extract_all(subject, F.lit(r"(?s)\{\{(.*?)\}\}"), 1)
    names = F.transform(
        inner,
        lambda m: ascii_lower(F.trim(F.substring_index(m, "|", 1))),
    )
    return F.array_distinct(names)
