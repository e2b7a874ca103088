"""Row filters of the state path and of the dashboard."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions import integer_text, normalize_key
from lanewatch.schemas import PORT_NUMBER_RANGE


def filter_resolved_ports(df: DataFrame, port_id: str = "port_id") -> DataFrame:
    """Rows that matched a known port.  Used on the state path only; history keeps all."""
    return df.where(F.col(port_id).isNotNull())


def filter_named_crossings(df: DataFrame, crossing_name: str = "crossing_name") -> DataFrame:
    """Rows whose crossing name, null read as '' and stripped, is not empty."""
    return df.where(normalize_key(crossing_name) != F.lit(""))


def filter_members(df: DataFrame, allowed: Mapping[str, Iterable[str]]) -> DataFrame:
    """Rows whose every listed column equals, case-sensitively, a member of its set.

    A null never matches.  Plain IN predicates, so they reach the Parquet scan.
    """
    cond = None
    for column, values in allowed.items():
        values = list(values)
        if not values:
            raise ValueError(f"empty value set for {column}")
        c = F.col(column).isin(values)
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def port_number_in_range(port_number: str = "port_number",
                         low: int = PORT_NUMBER_RANGE[0], high: int = PORT_NUMBER_RANGE[1]):
    """Port number, read as an integer (else null), is null or within [low, high]."""
    n = integer_text(port_number)
    return n.isNull() | n.between(low, high)


def filter_null_or_range(df: DataFrame, port_number: str = "port_number",
                         low: int = PORT_NUMBER_RANGE[0],
                         high: int = PORT_NUMBER_RANGE[1]) -> DataFrame:
    """Rows whose port number is missing, not an integer, or within the report's range."""
    return df.where(port_number_in_range(port_number, low, high))
