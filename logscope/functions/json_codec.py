"""Records that arrive as JSON text, decoded strictly.

``parse`` reads the wanted fields of a JSON object as VARIANT values, which keep
each value's JSON type; ``schema_of_variant`` names it (``STRING``, ``BIGINT``,
``DECIMAL(p,s)``, ``DOUBLE``, ``OBJECT<...>``, ``VOID`` for a JSON null). Other
fields are skipped, whatever they hold. The variant normalises ``5.0`` to an
integer decimal, so integer fields are also checked against the token as
written, read with ``get_json_object``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TOKEN = r"^-?[0-9]+\z"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(text: Column, *names: str) -> Column:
    """The named fields of a JSON object, or null when ``text`` is not exactly one object.

    The reader stops after the first value. Text after it breaks at least one of
    the two enclosing forms, whose closing brackets differ.
    """
    record = f"struct<{','.join(f'`{name}`:variant' for name in names)}>"
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{record}>", _STRICT)
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"struct<v:{record}>", _STRICT)
    return F.when(F.size(in_array) == 1, in_object["v"])


def is_absent_or_null(parsed: Column, name: str) -> Column:
    return parsed[name].isNull() | F.is_variant_null(parsed[name])


def is_string(parsed: Column, name: str) -> Column:
    return F.coalesce(F.schema_of_variant(parsed[name]) == "STRING", F.lit(False))


def is_bigint(text: Column, parsed: Column, name: str) -> Column:
    """True when the field is a JSON integer literal that fits in BIGINT."""
    token = F.get_json_object(text, f"$.{name}")
    return F.coalesce(
        (F.schema_of_variant(parsed[name]) == "BIGINT") & token.rlike(_INTEGER_TOKEN), F.lit(False)
    )


def string_value(parsed: Column, name: str) -> Column:
    return F.try_variant_get(parsed[name], "$", "string")


def bigint_value(parsed: Column, name: str) -> Column:
    return F.try_variant_get(parsed[name], "$", "bigint")


def decode_records(records: DataFrame, strings: tuple[str, ...], integers: tuple[str, ...] = (),
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, the fields and ``error`` of each record of JSON text in ``value``.

    ``error`` is null when the value is a JSON object whose fields all have their
    type. Otherwise the fields are null and it names the first fault:
    ``bad_json``, ``missing_field`` (absent or null) or ``bad_type``.
    """
    value, v = F.col("value"), F.col("_v")
    missing = reduce(or_, [is_absent_or_null(v, name) for name in (*strings, *integers)])
    typed = reduce(and_, [*[is_string(v, name) for name in strings],
                          *[is_bigint(value, v, name) for name in integers]])
    error = (F.when(v.isNull(), F.lit("bad_json"))
             .when(missing, F.lit("missing_field"))
             .when(~typed, F.lit("bad_type")))
    checked = (records.select(*keep, "value").withColumn("_v", parse(value, *strings, *integers))
               .withColumn("error", error))
    ok = F.col("error").isNull()
    return checked.select(*keep, *[F.when(ok, string_value(v, name)).alias(name) for name in strings],
                          *[F.when(ok, bigint_value(v, name)).alias(name) for name in integers], "error")
