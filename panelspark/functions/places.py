"""Parse hierarchical location keys: `US` is a country, `US_KD` a province and `US_KD_017` a district."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.columns import ColumnOrName, as_column

KEY_SEPARATOR = "_"


def is_subdivision(key: ColumnOrName) -> Column:
    """Check whether the key identifies a country subdivision. Null keys return null, so filters drop them."""
    return as_column(key).contains(KEY_SEPARATOR)


def is_country(key: ColumnOrName) -> Column:
    """Check whether the key identifies a country. Null keys return null, so filters drop them."""
    return ~is_subdivision(key)


def depth(key: ColumnOrName) -> Column:
    """Return the hierarchy level: 0 for a country, 1 for a province, 2 for a district."""
    return F.length(key) - F.length(F.replace(key, F.lit(KEY_SEPARATOR)))


def country_key(key: ColumnOrName) -> Column:
    """Extract the country key from a location key."""
    return F.substring_index(key, KEY_SEPARATOR, 1)


def parent_key(key: ColumnOrName) -> Column:
    """Return the parent location's key, or null for a country."""
    last_segment = F.substring_index(key, KEY_SEPARATOR, -1)
    return F.when(
        is_subdivision(key), F.left(key, F.length(key) - F.length(last_segment) - 1)
    )
