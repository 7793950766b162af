"""Parts of request URLs: host, path and one query parameter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host of a URL with or without scheme; the port is kept, case unchanged.

    The scheme prefixes ``android-app://``, ``http://`` and ``https://`` are
    removed, then the text is cut before the first ``/`` and the first ``?``.
    """
    rest = F.regexp_replace(url, r"^(android-app://|https?://)", "")
    return F.split_part(F.split_part(rest, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column) -> Column:
    """Path of a URL without its leading slash or query string.

    A trailing slash and a ``#`` fragment are kept; a URL with no ``/`` has the
    empty path.
    """
    rest = F.regexp_replace(url, r"^https?://", "")
    slash = F.instr(rest, "/")
    return (F.when(url.isNull(), F.lit(None).cast("string"))
            .when(slash == 0, F.lit(""))
            .otherwise(F.split_part(F.substr(rest, slash + 1), F.lit("?"), F.lit(1))))


def url_parameter(url: Column, name: str) -> Column:
    """Value of a query parameter, not URL-decoded; NULL when absent or empty.

    The name must start right after ``?`` or ``&``, so ``limit`` does not
    match inside ``xlimit=``.
    """
    pattern = r"[?&]" + name.replace(".", r"\.") + r"=([^&]*)"
    return F.nullif(F.regexp_extract(url, pattern, 1), F.lit(""))
