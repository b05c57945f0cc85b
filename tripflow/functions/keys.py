"""Trip keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.text import col
from tripflow.functions.time import hour_bucket_text


def similarity_key(region: Column | str, origin_cell: Column | str,
                   destination_cell: Column | str, departure: Column | str) -> Column:
    """Lower-case hex MD5 of region, both cells and the departure hour, unseparated.

    ``concat`` propagates NULL, so the key is NULL when any part is NULL.
    The data source and the minutes are deliberately not part of the key.
    """
    return F.md5(F.concat(col(region), col(origin_cell), col(destination_cell),
                          hour_bucket_text(departure)))


def uuid_from_text(text: Column) -> Column:
    """Deterministic UUID-shaped id: the MD5 of the text laid out 8-4-4-4-12."""
    h = F.md5(text)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
