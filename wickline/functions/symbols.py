"""Parsing of pair symbols, which usually have the form ``EXCHANGE_MARKET_COIN_QUOTE``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.schemas import PAIR_COL

SEGMENT_NAMES = ("exchange", "market", "coin", "quote")


def parse_symbol(symbol: Column | str = PAIR_COL) -> dict[str, Column]:
    """Return the first four segments keyed by name, with null for any missing segment."""
    segments = F.split(symbol, "_")
    return {name: F.get(segments, index) for index, name in enumerate(SEGMENT_NAMES)}


def segment_count(symbol: Column | str = PAIR_COL) -> Column:
    """Count the symbol's segments, including empty ones."""
    return F.array_size(F.split(symbol, "_"))


def is_spot_pair(symbol: Column | str = PAIR_COL) -> Column:
    """Check whether the symbol has exactly four segments and its market is SPOT."""
    return F.rlike(symbol, F.lit(r"\A[^_]*+_SPOT_[^_]*+_[^_]*+\z"))


def extract_exchange(symbol: Column | str = PAIR_COL) -> Column:
    """Return the text before the first underscore, or the whole symbol if it has none."""
    return F.substring_index(symbol, "_", 1)


def remove_quotes(symbol: Column | str = PAIR_COL) -> Column:
    """Remove all double quotes from the symbol, for use as a series label."""
    return F.replace(symbol, F.lit('"'), F.lit(""))
