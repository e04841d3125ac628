"""Loading delimited text lines against a declared field layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import field, parse_int, parse_long, split_fields, strip_control

# Field converters: text to the declared type, null when the text does not fit.
_CONVERTERS = {
    "string": lambda c: c,
    "trimmed": strip_control,
    "int": parse_int,
    "bigint": parse_long,
    "long": parse_long,
}


def load_delimited(lines: DataFrame, sep: str, layout: Sequence[tuple[int, str, str]],
                   value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns from delimited lines, plus ``reason`` for lines that do not fit.

    ``layout`` lists ``(position, name, type)``; types are ``string`` (as
    written), ``trimmed`` (characters up to U+0020 removed at both ends),
    ``int`` and ``bigint`` (ASCII digits with an optional sign).  Lines are
    split like Java's ``String.split`` (no trailing empty fields).  ``reason``
    is null for good lines, ``short_line`` when a position is missing, else
    ``bad_<name>`` for the first field that does not convert.
    """
    f = lines.withColumn("_f", split_fields(value_col, sep))
    need = max(pos for pos, _, _ in layout) + 1
    cols: list[Column] = []
    reason = F.when(F.size("_f") < need, F.lit("short_line"))
    for pos, name, typ in layout:
        raw = field(F.col("_f"), pos)
        conv = _CONVERTERS[typ](raw)
        cols.append(conv.alias(name))
        if typ in ("int", "bigint", "long"):
            reason = reason.when(conv.isNull(), F.lit(f"bad_{name}"))
    return f.select(*keep, *cols, reason.alias("reason"))
