"""Column expressions that use only built-in Spark functions, so they support whole-stage codegen."""

from clinmart.functions.categories import (
    age_band,
    business_key,
    category_text,
    cut,
    disease_label,
    has_disease,
    position_in,
    recode,
    sentinel_to_null,
)
from clinmart.functions.dates import date_parts, load_stamp, random_event_time, utc_date
from clinmart.functions.numbers import (
    SEED,
    percent_text,
    percentage,
    ratio_or_zero,
    seeded_hash,
)

__all__ = [
    "SEED",
    "age_band",
    "business_key",
    "category_text",
    "cut",
    "date_parts",
    "disease_label",
    "has_disease",
    "load_stamp",
    "percent_text",
    "percentage",
    "position_in",
    "random_event_time",
    "ratio_or_zero",
    "recode",
    "seeded_hash",
    "sentinel_to_null",
    "utc_date",
]
