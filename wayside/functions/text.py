"""Text cleaning and safe parsing as Spark column expressions.

All helpers return ``Column`` expressions made of built-in functions, so they
stay inside whole-stage code generation. NULL input gives NULL output unless a
docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, the spaces
# U+2000 to U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space; ``''`` stays ``''``."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Trim, then turn an empty result into NULL."""
    s = strip(c)
    return F.when(s != "", s)


def normal_name(c: Column | str) -> Column:
    """A name for comparison: lower case, trimmed, every run of white space as one space."""
    return F.regexp_replace(F.lower(strip(c)), f"[{WHITE_SPACE_CHARS}]+", " ")


def safe_int(c: Column | str) -> Column:
    """Integer from text that is, once trimmed, an optional sign and digits.

    Anything else (``'3.0'``, ``'x'``, ``''``, a value out of range) is NULL.
    """
    s = strip(_col(c).cast("string"))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def safe_double(c: Column | str) -> Column:
    """Double from text that is, once trimmed, a decimal number with '.' as point.

    An optional sign and exponent are allowed; ``'50,1'``, ``''``, ``'NaN'``
    and words are NULL.
    """
    s = strip(_col(c).cast("string"))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def is_integer_text(c: Column | str) -> Column:
    """True when the trimmed text is an optional sign and digits."""
    return F.coalesce(strip(_col(c).cast("string")).rlike(INTEGER_PATTERN), F.lit(False))


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number with '.' as point."""
    return F.coalesce(strip(_col(c).cast("string")).rlike(DECIMAL_PATTERN), F.lit(False))


def extract_year(c: Column | str) -> Column:
    """First four consecutive ASCII digits as an integer, else NULL.

    ``'ok. 1890'`` gives 1890, ``'12.03.1947'`` gives 1947 and ``'18905'``
    gives 1890.
    """
    return F.regexp_substr(_col(c).cast("string"), F.lit("[0-9]{4}")).try_cast("long")


def plain_number(c: Column | str) -> Column:
    """A double as the shortest plain decimal text that reads back as itself.

    No exponent and no trailing ``.0``: 50.0 gives ``'50'``, 1.0E-4 gives
    ``'0.0001'`` and 1.5E7 gives ``'15000000'``.
    """
    s = _col(c).cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    digits = F.concat(F.regexp_extract(s, sci, 2), F.regexp_replace(F.regexp_extract(s, sci, 3), "0+$", ""))
    exp = F.regexp_extract(s, sci, 4).cast("int")
    n = F.length(digits)
    shifted = (
        F.when(exp < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits))
        .when(exp >= n - 1, F.concat(digits, F.repeat(F.lit("0"), exp - (n - 1))))
        .otherwise(F.concat(F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2)))
    )
    return F.when(s.contains("E"), F.concat(sign, shifted)).otherwise(F.regexp_replace(s, r"\.0$", ""))


def decimal_text(c: Column | str) -> Column:
    """A double as the shortest decimal text with at least one digit after the point.

    ``5.0`` gives ``'5.0'`` and ``12.34`` gives ``'12.34'``.
    """
    p = plain_number(c)
    return F.when(p.contains("."), p).otherwise(F.concat(p, F.lit(".0")))


def html_escape(c: Column | str) -> Column:
    """Text for an HTML cell: NULL becomes ``''``; ``& < > " '`` are escaped.

    ``&`` is replaced first so the other entities are not escaped twice.
    """
    s = F.coalesce(_col(c).cast("string"), F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        s = F.replace(s, F.lit(raw), F.lit(entity))
    return s


def join_non_blank(cols: list[Column | str], sep: str = " | ") -> Column:
    """Trim each text, drop blank ones and join the rest in order; NULL if none remain."""
    joined = F.concat_ws(sep, *[blank_to_null(c) for c in cols])
    return F.when(joined != "", joined)


def type_label(type_id: Column | str, default: str | None = None) -> Column:
    """``'typ_<id>'`` from a type id taken as text; NULL id gives ``default``."""
    label = F.concat(F.lit("typ_"), _col(type_id).cast("string"))
    return label if default is None else F.coalesce(label, F.lit(default))


def lat_lon_text(lat: Column | str, lon: Column | str) -> Column:
    """``'<lat>, <lon>'`` with both numbers as plain shortest decimals."""
    return F.concat(plain_number(lat), F.lit(", "), plain_number(lon))


def tooltip(kind: Column | str, description: Column | str, date: Column | str,
            no_description: str = "brak opisu") -> Column:
    """``kind | description | date`` for a map pin.

    A missing description reads ``no_description`` (default: the Polish for
    "no description") and a missing date reads ``''``; a NULL kind makes the
    whole text NULL.
    """
    return F.concat(
        _col(kind), F.lit(" | "),
        F.coalesce(_col(description), F.lit(no_description)), F.lit(" | "),
        F.coalesce(_col(date), F.lit("")),
    )
