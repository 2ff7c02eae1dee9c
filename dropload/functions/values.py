"""Conversions of delivered text values and check-digit validations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the Brazilian company tax number (CNPJ) check digits, as defined
# by the tax authority: first digit over 12 digits, second over 13.
CNPJ_WEIGHTS_1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
CNPJ_WEIGHTS_2 = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def int32_text(text: Column) -> Column:
    """A base-10 integer (leading zeros allowed) that fits 32 bits, else null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def int64_text(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def decimal_text(text: Column) -> Column:
    """A decimal number written with '.' as separator, else null ('1.234,56' is null)."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def text_kind(text: Column) -> Column:
    """'int', 'decimal', 'boolean' or 'string': what a delivered text can be read as."""
    return (
        F.when(int64_text(text).isNotNull(), "int").when(text.rlike(_DECIMAL), "decimal")
        .when(F.lower(text).isin("true", "false"), "boolean").otherwise("string")
    )


def is_digits(text: Column, n: int) -> Column:
    return F.coalesce(text.rlike(rf"^[0-9]{{{n}}}\z"), F.lit(False))


def _digit(text: Column, i: int) -> Column:
    return F.substring(text, i, 1).cast("int")


def _mod11_digit(text: Column, weights: list[int]) -> Column:
    s = sum((_digit(text, i + 1) * w for i, w in enumerate(weights)), F.lit(0))
    r = s % 11
    return F.when(r < 2, F.lit(0)).otherwise(11 - r)


def cnpj_valid(digits: Column) -> Column:
    """True for 14 ASCII digits, not all equal, whose two check digits hold."""
    all_same = digits.rlike(r"^(.)\1*$")
    ok = (
        is_digits(digits, 14)
        & ~F.coalesce(all_same, F.lit(False))
        & (_mod11_digit(digits, CNPJ_WEIGHTS_1) == _digit(digits, 13))
        & (_mod11_digit(digits, CNPJ_WEIGHTS_2) == _digit(digits, 14))
    )
    return F.when(is_digits(digits, 14), ok).otherwise(F.lit(False))


def ean13_valid(ean: Column) -> Column:
    """True when 13 ASCII digits end with the EAN check digit (weights 1,3,1,3,...)."""
    s = sum((_digit(ean, i + 1) * (1 if i % 2 == 0 else 3) for i in range(12)), F.lit(0))
    check = (F.lit(10) - s % 10) % 10
    return F.when(is_digits(ean, 13), check == _digit(ean, 13)).otherwise(F.lit(False))


def exact(number: Column, digits: int = 24) -> Column:
    """A number as a decimal with six places, for arithmetic without rounding; null if it has more than ``digits`` digits."""
    return number.try_cast(f"decimal({digits},6)")


def date_text(text: Column) -> Column:
    """The day that eight digits yyyymmdd name, else null."""
    return F.when(is_digits(text, 8), F.try_to_date(text, "yyyyMMdd"))
