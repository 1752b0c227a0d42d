"""Canonical JSON text and the document content hash.

A document's hash is the lowercase hex MD5 of a JSON object with sorted keys,
``", "`` and ``": "`` separators, every non-ASCII character written as a
``\\uXXXX`` escape (UTF-16 code units, so characters above U+FFFF become a
surrogate pair), standard short escapes for quotes, backslash and common
control characters, and ``\\u00XX`` for other control characters and DEL.
Integers are JSON numbers, times are their ISO text, prices are strings with
two decimals and nulls are ``null``.

Everything is built from Spark column expressions, so hashing runs inside the
JVM next to the data.  Plain printable ASCII text takes a fast path through
``concat``; other text is escaped per UTF-16 code unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.functions.times import iso_text

# Names with the JSON text of their values, and names with their types.
Pairs = Sequence[tuple[str, Column]]
Kinds = Sequence[tuple[str, T.DataType]]

# Printable ASCII other than the double quote and the backslash needs no escape.
_PLAIN_ASCII = r"^[ !#-\[\]-~]*\z"

# Short escapes of the JSON standard, keyed by UTF-16 code unit in hex.
_SHORT_ESCAPES = {
    "0022": '\\"',
    "005C": "\\\\",
    "0008": "\\b",
    "000C": "\\f",
    "000A": "\\n",
    "000D": "\\r",
    "0009": "\\t",
}


def _escape_unit(u: Column) -> Column:
    expr = None
    for unit, text in _SHORT_ESCAPES.items():
        expr = (F.when(u == unit, F.lit(text)) if expr is None
                else expr.when(u == unit, F.lit(text)))
    return expr.when(
        (u < "0020") | (u >= "007F"), F.concat(F.lit("\\u"), F.lower(u))
    ).otherwise(F.decode(F.unhex(u), "UTF-16BE"))


def json_string(col: str | Column) -> Column:
    """JSON text of a string value (with quotes), or ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    units = F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit("(....)"), 1)
    escaped = F.array_join(F.transform(units, _escape_unit), "")
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(_PLAIN_ASCII), F.concat(F.lit('"'), c, F.lit('"')))
        .otherwise(F.concat(F.lit('"'), escaped, F.lit('"')))
    )


def json_plain(col: str | Column) -> Column:
    """JSON text of a string known to need no escape (ISO time text), or
    ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.concat(F.lit('"'), c, F.lit('"')), F.lit("null"))


def json_number(col: str | Column) -> Column:
    """JSON text of an integer value, or ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("null"))


def json_money(col: str | Column) -> Column:
    """A price as a JSON string with two decimals (``"1234.50"``), or ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        F.concat(F.lit('"'), c.cast("decimal(12,2)").cast("string"), F.lit('"')),
        F.lit("null"),
    )


def json_value(value: Column, kind: T.DataType) -> Column:
    """JSON text of a value of any plain type: numbers and truth values as such, decimals
    as strings, times as their ISO text and everything else as text; ``null`` for null."""
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return json_plain(iso_text(value))
    if isinstance(kind, (T.IntegralType, T.BooleanType, T.FractionalType)) and not isinstance(
            kind, T.DecimalType):
        return json_number(value)
    return json_string(value.cast("string"))


def json_object(pairs: list[tuple[str, Column]]) -> Column:
    """A JSON object from (key, value-text) pairs; keys are written sorted."""
    parts: list[Column] = [F.lit("{")]
    for i, (key, value) in enumerate(sorted(pairs, key=lambda p: p[0])):
        sep = "" if i == 0 else ", "
        parts.append(F.lit(f'{sep}"{key}": '))
        parts.append(value)
    parts.append(F.lit("}"))
    return F.concat(*parts)


def json_array(texts: Column) -> Column:
    """A JSON array from an array of element texts; ``[]`` when empty or null."""
    return F.concat(F.lit("["), F.coalesce(F.array_join(texts, ", "), F.lit("")), F.lit("]"))


# Fragments of the document shape.  Each takes text already rendered for the
# nested parts, so the same builders serve rows (fast path) and structs.

def line_json(product_id: Column, name_json: Column, price: Column,
              quantity: Column, price_at_time: Column) -> Column:
    """JSON text of one order line."""
    return json_object([
        ("product_id", json_number(product_id)),
        ("name", name_json),
        ("price", json_money(price)),
        ("quantity", json_number(quantity)),
        ("price_at_time", json_money(price_at_time)),
    ])


def order_json(order_id: Column, status_json: Column, created_json: Column,
               updated_json: Column, deleted_json: Column, products_json: Column,
               more: Pairs = ()) -> Column:
    """JSON text of one order element from the JSON text of its parts; ``more`` are
    fields that the source has gained."""
    return json_object([
        ("order_id", json_number(order_id)),
        ("status", status_json),
        ("created_at", created_json),
        ("updated_at", updated_json),
        ("deleted_at", deleted_json),
        ("products", products_json), *more,
    ])


def document_json(id_: Column, name_json: Column, email_json: Column, created_json: Column,
                  updated_json: Column, deleted_json: Column, orders_json: Column,
                  more: Pairs = ()) -> Column:
    """JSON text of a whole document from the JSON text of its parts,
    without its bookkeeping fields; ``more`` are fields that the source has gained."""
    return json_object([
        ("id", json_number(id_)),
        ("name", name_json),
        ("email", email_json),
        ("created_at", created_json),
        ("updated_at", updated_json),
        ("deleted_at", deleted_json),
        ("orders", orders_json), *more,
    ])


def orders_json_from_structs(orders: Column, added: Kinds = ()) -> Column:
    """JSON array text of typed order elements (times as text, prices as
    decimals), in array order; ``added`` names further fields and their types."""
    def one_line(p: Column) -> Column:
        return line_json(p["product_id"], json_string(p["name"]), p["price"],
                         p["quantity"], p["price_at_time"])

    def one_order(o: Column) -> Column:
        products = json_array(F.transform(o["products"], one_line))
        products = F.when(o["products"].isNull(), F.lit("null")).otherwise(products)
        return order_json(o["order_id"], json_string(o["status"]),
                          json_string(o["created_at"]), json_string(o["updated_at"]),
                          json_string(o["deleted_at"]), products,
                          [(name, json_value(o[name], kind)) for name, kind in added])

    return F.when(orders.isNull(), F.lit("null")).otherwise(
        json_array(F.transform(orders, one_order)))


def document_hash(id_: Column, name: Column, email: Column, created_text: Column,
                  updated_text: Column, deleted_text: Column, orders: Column,
                  more: Pairs = (), order_added: Kinds = ()) -> Column:
    """Content hash of a typed document whose orders are structs and whose
    times are text (escaped like any other text)."""
    return F.md5(document_json(id_, json_string(name), json_string(email),
                               json_string(created_text), json_string(updated_text),
                               json_string(deleted_text),
                               orders_json_from_structs(orders, order_added), more))

