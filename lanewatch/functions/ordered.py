"""Order-aware aggregates: the first or last non-blank value of a group.

Expressed as min/max over a struct whose leading fields are the order, so
Spark can aggregate partially on the map side (a hot key costs one partial row
per task, not one task for the whole key) and the pick is deterministic even
after a shuffle, unlike first()/last().
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewatch.functions._cols import as_col
from lanewatch.functions.text import non_blank


def first_non_blank(value, *order) -> Column:
    """Value at the smallest `order` among rows where it is not null or blank; untrimmed."""
    value = as_col(value)
    keyed = F.when(non_blank(value).isNotNull(),
                   F.struct(*[as_col(o).alias(f"o{i}") for i, o in enumerate(order)],
                            value.alias("v")))
    return F.min(keyed)["v"]


def last_non_blank_reading(value, *order) -> Column:
    """The row with the largest `order` where `value` is not null or blank.

    A struct of the order columns (o0, o1, ...) and the value (v); null when
    no row has a value.  Keeping the order tells where the value came from.
    """
    value = as_col(value)
    keyed = F.when(non_blank(value.cast("string")).isNotNull(),
                   F.struct(*[as_col(o).alias(f"o{i}") for i, o in enumerate(order)],
                            value.alias("v")))
    return F.max(keyed)


def last_non_blank(value, *order) -> Column:
    """Value at the largest `order` among rows where it is not null or blank; untrimmed."""
    return last_non_blank_reading(value, *order)["v"]
