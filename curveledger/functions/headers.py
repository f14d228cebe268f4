"""Convert feed headers to normalized column names, maturities and labels."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    call_function,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

# Supported maturity units and their length in months.
MONTHS_PER_UNIT = {"mo": 1, "month": 1, "months": 1, "yr": 12, "year": 12, "years": 12}

_MATURITY_COLUMN_PATTERN = rf"\At_([0-9]+)(?:_([0-9]+))?_({'|'.join(MONTHS_PER_UNIT)})$"

# Round months so that '0.1 Yr' and '1.2 Mo' produce the same key despite floating-point error.
_MONTH_DECIMALS = 12


def clean_name(header: Column) -> Column:
    """Normalize a header to a column name, e.g. '1.5 Month' to 't_1_5_month', unless it starts with '_'."""
    words = array_join(regexp_extract_all(header, lit("[A-Za-z0-9]+"), 0), "_")
    name = regexp_replace(
        translate(words, ascii_uppercase, ascii_lowercase), r"\A(?=[0-9])", "t_"
    )
    return when(header.startswith("_"), header).otherwise(name)


def deduplicate_column_names(names: Column) -> Column:
    """Remove empty and duplicate column names, preserving order."""
    return array_distinct(array_remove(names, ""))


def maturity_months(name: Column) -> Column:
    """Parse the maturity in months from a normalized column name. Returns null for non-maturity columns."""
    integer_part, fractional_part, unit = (
        regexp_extract(name, _MATURITY_COLUMN_PATTERN, group) for group in (1, 2, 3)
    )
    unit_months = map_from_arrays(
        lit(list(MONTHS_PER_UNIT)), lit(list(MONTHS_PER_UNIT.values()))
    )
    amount = concat_ws(".", integer_part, fractional_part).try_cast("double")
    return when(unit != "", F.round(amount * unit_months[unit], _MONTH_DECIMALS))


def get_maturity_columns(names: list[str]) -> dict[str, float]:
    """Map a schema's maturity column names to months. Driver-side equivalent of ``maturity_months``."""
    matches = filter(
        None, (re.fullmatch(_MATURITY_COLUMN_PATTERN, name) for name in names)
    )
    return {
        m[0]: round(
            float(f"{m[1]}.{m[2] or 0}") * MONTHS_PER_UNIT[m[3]], _MONTH_DECIMALS
        )
        for m in matches
    }


def maturity_label(months: Column) -> Column:
    """Format a maturity as a short label, e.g. '3M', '1.5M', '18M' or '2Y'."""
    return _format_maturity(months, month_unit="M", year_unit="Y")


def format_maturity_label(months: float) -> str:
    """Format a maturity as a short label. Driver-side equivalent of ``maturity_label``."""
    amount, unit = (
        (months / 12, "Y") if months > 0 and months % 12 == 0 else (months, "M")
    )
    return f"{amount:.{_MONTH_DECIMALS}f}".rstrip("0").removesuffix(".") + unit


def maturity_header(months: Column) -> Column:
    """Format a maturity as a standard feed header, e.g. '3 Mo', '1.5 Mo' or '2 Yr'."""
    return _format_maturity(months, month_unit=" Mo", year_unit=" Yr")


def _format_maturity(months: Column, month_unit: str, year_unit: str) -> Column:
    def format_with_unit(amount: Column, unit: str) -> Column:
        int_amount = amount.try_cast("bigint")
        decimal_text = call_function(
            "format_number", amount, lit("0." + "#" * _MONTH_DECIMALS)
        )
        return concat(
            when(int_amount == amount, int_amount.cast("string")).otherwise(
                decimal_text
            ),
            lit(unit),
        )

    is_whole_years = (months > 0) & (months % 12 == 0)
    return when(is_whole_years, format_with_unit(months / 12, year_unit)).otherwise(
        format_with_unit(months, month_unit)
    )
