"""Column expressions for labelling, binning and encoding values."""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, FractionalType

# The dashboards' age-band labels, in Vietnamese: under 40, 40 to 55, over 55.
AGE_BAND_LABELS = ("Dưới 40", "40-55", "Trên 55")

# Prepended to the staging row id to form a patient's business key.
PATIENT_PREFIX = "UCI-"


def has_disease(grade: Column, threshold: int = 0) -> Column:
    """Return whether the outcome grade exceeds `threshold`, or false if the grade is null."""
    return F.coalesce(grade > threshold, F.lit(False))


def disease_label(grade: Column) -> Column:
    """Return `has_disease` as a 0/1 training label."""
    return has_disease(grade).cast("int")


def age_band(age: Column, labels: Sequence[str] = AGE_BAND_LABELS) -> Column:
    """Map an age to its reporting band: under 40, 40 to 55 inclusive, or anything else (including null)."""
    young, middle, old = labels
    return F.when(age < 40, young).when(age <= 55, middle).otherwise(old)


def cut(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the half-open bin [low, high) containing the value, or null if there is none."""
    bins = list(pairwise(edges))
    if not bins or len(bins) != len(labels) or any(low >= high for low, high in bins):
        raise ValueError("edges must rise strictly, with one label between each two")
    return F.coalesce(
        *[
            F.when((value >= low) & (value < high), label)
            for (low, high), label in zip(bins, labels)
        ]
    )


def recode(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Map values by exact match; unmapped values become null."""
    return F.coalesce(
        *[F.when(value == old, new) for old, new in mapping.items()], F.lit(None)
    )


def sentinel_to_null(value: Column, sentinel: float = 0) -> Column:
    """Replace a sentinel value with null."""
    return F.when(value != sentinel, value)


def category_text(value: Column, data_type: DataType) -> Column:
    """Cast a category to string, formatting booleans as 'True' and 'False' and preserving nulls."""
    if isinstance(data_type, BooleanType):
        return F.when(value, "True").when(~value, "False")
    # Adding zero normalizes -0.0 to 0.0, so both map to the same category.
    return (value + 0 if isinstance(data_type, FractionalType) else value).cast(
        "string"
    )


def position_in(value: Column, categories: Sequence[str]) -> Column:
    """Return the zero-based index of a string in a short list, or null if it is not found."""
    position = F.array_position(F.lit(list(categories)).cast("array<string>"), value)
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def business_key(row_id: Column, prefix: str = PATIENT_PREFIX) -> Column:
    """Build a patient's business key from the staging row id."""
    return F.concat(F.lit(prefix), row_id.cast("string"))
