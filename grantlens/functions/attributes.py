"""Typed reads of the entitlement ``attributes`` JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_member_text(attributes: Column, member: str) -> Column:
    """A top-level member as text: strings unquoted and unescaped, numbers as written; NULL when
    the member is absent, JSON null, or the text is not JSON."""
    return F.get_json_object(attributes, f"$.{member}")


def json_string_member(attributes: Column, member: str) -> Column:
    """A top-level member only when the attributes are a JSON object holding a string there."""
    v = F.try_parse_json(attributes)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    m = F.try_variant_get(v, f"$.{member}", "variant")
    return F.when(is_object & (F.schema_of_variant(m) == "STRING"),
                  F.try_variant_get(v, f"$.{member}", "string"))


def has_member(attributes: Column, member: str) -> Column:
    """True when the attributes are a JSON object with the key present (even holding null)."""
    return F.coalesce(F.array_contains(F.json_object_keys(attributes), member), F.lit(False))


def digits_as_int(text: Column) -> Column:
    """The integer written by ``text`` when it is one or more ASCII digits and nothing else
    (leading zeros allowed); NULL for signs, decimals, padding, a trailing newline or a value
    beyond the int range."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def sensitivity(attributes: Column) -> Column:
    """Integer sensitivity of an entitlement, or NULL when not a plain digit string or number."""
    return digits_as_int(json_member_text(attributes, "sensitivity"))
