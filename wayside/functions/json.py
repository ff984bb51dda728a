"""JSON text read through Spark's VARIANT type.

Person lists arrive as JSON text in a string column and are often untidy:
cut-off text, a bare object instead of a list, lists that mix objects with
numbers, NULLs or strings. Parsing to VARIANT keeps every good element of a
list, gives no elements for text that is not a JSON array, and lets each
element be checked for being an object before its keys are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(c: Column | str) -> Column:
    """VARIANT of the text, NULL when it is not valid JSON."""
    return F.try_parse_json(_col(c))


def json_array(c: Column | str) -> Column:
    """The elements of a JSON array as ``array<variant>``.

    NULL when the text is not valid JSON or is valid JSON other than an array.
    """
    return F.try_variant_get(parse_json(c), "$", "array<variant>")


def is_json_array(c: Column | str) -> Column:
    """True when the text parses as a JSON array (an empty one included)."""
    return json_array(c).isNotNull()


def is_object(v: Column | str) -> Column:
    """True when a VARIANT value holds a JSON object."""
    return F.coalesce(F.startswith(F.schema_of_variant(_col(v)), F.lit("OBJECT")), F.lit(False))


def field_text(v: Column | str, key: str) -> Column:
    """A key of a VARIANT object as text.

    A string reads as itself and a number or boolean as its JSON text (1890
    gives ``'1890'``, 45.0 gives ``'45.0'``); a JSON null, an absent key, an
    object or an array give NULL.
    """
    path = f"$.{key}"
    kind = F.schema_of_variant(F.variant_get(_col(v), path, "variant"))
    nested = F.startswith(kind, F.lit("OBJECT")) | F.startswith(kind, F.lit("ARRAY"))
    text = F.try_variant_get(_col(v), path, "string")
    # Decimals lose their closing zeros; whole numbers up to 18 digits are not decimals.
    whole = F.startswith(kind, F.lit("DECIMAL")) & text.rlike(r"^-?\d{1,18}$")
    return F.when(~nested, F.when(whole, F.concat(text, F.lit(".0"))).otherwise(text))
