"""Column helpers for adding operator results to a DataFrame with an arbitrary schema."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def spare_name(purpose: str) -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"{purpose}_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand ``struct_col`` into top-level columns of ``df``, replacing existing columns with the same names.

    The struct goes through ``explode`` so that it is evaluated once, however many fields downstream filters reference.
    """
    temp_col = spare_name("result")
    exploded_df = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    return (
        exploded_df.drop(*exploded_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
