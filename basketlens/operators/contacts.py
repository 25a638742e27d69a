"""Repairing customer names, e-mails and phones that only break the rules by spelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.rules import is_valid_email, is_valid_name, is_valid_phone

# The letters of valid names that Unicode also spells as a letter and a mark (и + breve, е + diaeresis), with their composed form.
COMPOSED = {"\u0438\u0306": "й", "\u0418\u0306": "Й", "\u0435\u0308": "ё", "\u0415\u0308": "Ё"}


def repaired_name(name: Column) -> Column:
    """Composed letters, single spaces, and a capital at the start of each part between spaces or hyphens."""
    text = reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), COMPOSED.items(), name)
    text = F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))
    parts = F.split(text, r"(?<=[ \-])")
    return F.array_join(F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))), "")


def repaired_email(email: Column) -> Column:
    return F.lower(F.regexp_replace(email, r"(?U)\A\s+|\s+\z", ""))


def repaired_phone(phone: Column) -> Column:
    """+7 and ten digits from spellings with spaces, hyphens, brackets, or 8 or 7 in front."""
    return F.regexp_replace(F.regexp_replace(phone, r"(?U)[\s\-()]", ""), r"\A(?:8|\+?7)([0-9]{10})\z", r"+7$1")


REPAIRS = {
    "customer_name": (repaired_name, lambda c: is_valid_name(c, compound=True)),
    "customer_surname": (repaired_name, lambda c: is_valid_name(c, compound=True)),
    "customer_primary_email": (repaired_email, is_valid_email),
    "customer_primary_phone": (repaired_phone, is_valid_phone),
}


def repair_contacts(personal_info: DataFrame) -> DataFrame:
    """Each customer row with repaired contacts; values that stay invalid become NULL.

    ``repaired_values`` counts those of the four that are valid now and differ from
    what was stored, ``rejected_values`` those that became NULL. Repairing the
    result again changes nothing.
    """
    fixed = {c: F.when(valid(repair(F.col(c))), repair(F.col(c))) for c, (repair, valid) in REPAIRS.items()}
    rows = personal_info.select("*", *(v.alias(f"_{c}") for c, v in fixed.items()))
    count = lambda conditions: reduce(Column.__add__, (F.when(x, 1).otherwise(0) for x in conditions)).cast("int")
    return rows.select(
        "customer_id", *(F.col(f"_{c}").alias(c) for c in REPAIRS),
        count(F.col(f"_{c}") != F.col(c) for c in REPAIRS).alias("repaired_values"),
        count(F.col(f"_{c}").isNull() & F.col(c).isNotNull() for c in REPAIRS).alias("rejected_values"))


def rejected_contacts(personal_info: DataFrame) -> DataFrame:
    """The stored values that can't be repaired: customer, column and value."""
    values = [F.when(~valid(repair(F.col(c))), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value"))) for c, (repair, valid) in REPAIRS.items()]
    return personal_info.select("customer_id", F.explode(F.array_compact(F.array(*values))).alias("v")).select("customer_id", "v.*")
