"""Joining rows with hot keys to a small table of keys.

A key that holds a large share of all rows would send them to one task.  Here
the rows of every key are dealt over several salts and the lookup table is
repeated once per salt, so a hot key is shared between that many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(rows: DataFrame, lookup: DataFrame, on: list[str], spread_by: list[str], how: str = "inner",
                salts: int = 32, merge: bool = True) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``on``, dealing the rows of one key over ``salts`` tasks.

    ``spread_by`` names columns of ``rows`` that differ between the rows of a key.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``: forms in which a
    repeated lookup row can't appear twice.  Null keys match nothing.

    The planner sizes a stored lookup without its repeats and might broadcast too
    much, so a sort-merge join is asked for.  ``merge=False`` leaves the choice to it,
    for lookups that are far smaller than the data they are computed from.
    """
    salt = F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int")
    repeated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    repeated = repeated.hint("merge") if merge else repeated
    return rows.withColumn("_salt", salt).join(repeated, [*on, "_salt"], how).drop("_salt")
