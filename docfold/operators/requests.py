"""Write requests against the source tables: validation and set-based apply.

A request names a table, an action (insert, update, delete, purge), a row key
and a JSON payload of column values.  Payloads are parsed JVM-side into
``VARIANT`` values, so key sets and JSON value kinds are checked without a
Python UDF.  Requests apply in (requested_at, request_id) order; where order
matters (consecutive keys, last write wins, first holder of a unique value
wins) it is expressed with aggregates and distributed numbering, never a
global window.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.sequence import number_rows
from docfold.functions.times import ntz
from docfold.spec import CUSTOMERS, LINES, ORDERS, PRODUCTS, SOURCE_TABLES, TableSpec

Mark = str | datetime

ACTIONS = ("insert", "update", "delete", "purge")
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def _kind(key: str) -> Column:
    """Schema name of the payload value under ``key``: 'BIGINT', 'STRING',
    'VOID' for a JSON null, SQL null when the key is absent."""
    return F.schema_of_variant(F.try_variant_get(F.col("_v"), f"$.{key}", "variant"))


def _kind_ok(key: str, kind: str) -> Column:
    k = _kind(key)
    if kind == "integer":
        ok = k.isin(*_INTEGER_KINDS)
    elif kind == "text":
        ok = k == "STRING"
    else:
        text = F.try_variant_get(F.col("_v"), f"$.{key}", "string")
        ok = ((k == "STRING") & text.rlike(_DECIMAL_TEXT)) | k.isin(*_INTEGER_KINDS) | (
            k.startswith("DECIMAL") | (k == "DOUBLE"))
    return k.isNull() | (k == "VOID") | ok


def whole_json(payload: str) -> Column:
    """The parsed payload, null when anything but white space follows the value.  The
    parser stops after one value, so the payload is read as the only item of a list, and
    also as that of an object: text that closes one of them early breaks the other."""
    items = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"v": '), F.col(payload), F.lit("}")))
    more = F.try_variant_get(items, "$[1]", "variant")
    return F.when(more.isNull() & held.isNotNull(), F.try_variant_get(items, "$[0]", "variant"))


def has_key(key: str) -> Column:
    """The payload object has ``key`` (a JSON null counts as present)."""
    return F.coalesce(F.array_contains(F.col("_keys"), key), F.lit(False))


def value(key: str, sql_type: str) -> Column:
    """The payload value under ``key`` as ``sql_type`` (null when absent,
    null or not convertible)."""
    return F.try_variant_get(F.col("_v"), f"$.{key}", sql_type)


def _valid_for(spec: TableSpec) -> Column:
    allowed = [k for k, _ in spec.payload]
    keys_ok = F.forall("_keys", lambda k: k.isin(*allowed))
    kinds_ok = F.lit(True)
    for k, kind in spec.payload:
        kinds_ok = kinds_ok & _kind_ok(k, kind)
    is_object = F.col("_keys").isNotNull()
    required, kept = F.lit(True), F.lit(True)
    for k in spec.required:
        given = F.coalesce(_kind(k), F.lit("VOID")) != "VOID"
        required = required & has_key(k) & given
        kept = kept & (~has_key(k) | given)
    body = is_object & keys_ok & kinds_ok
    action = F.col("action")
    return (
        F.when(action == "insert", F.col("row_id").isNull() & body & required)
        .when(action == "update", F.col("row_id").isNotNull() & body
              & kept & (F.size("_keys") >= 1))
        .when(action.isin("delete", "purge"),
              F.col("row_id").isNotNull() & F.col("payload").isNull())
        .otherwise(F.lit(False))
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Requests (once per request_id) with ``_v`` (the parsed payload),
    ``_keys`` (its keys, null unless it is an object) and ``valid``."""
    parsed = requests.withColumns({
        "_v": whole_json("payload"),
        "_keys": F.json_object_keys("payload"),
    })
    parsed = parsed.withColumn(
        "_keys", F.when(F.schema_of_variant("_v").startswith("OBJECT"), F.col("_keys")))
    valid = F.lit(False)
    for name, spec in SOURCE_TABLES.items():
        valid = F.when(F.col("table_name") == name, _valid_for(spec)).otherwise(valid)
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def fits_columns() -> Column:
    """Whether the values of a parsed request fit their columns: text within its length, and
    a product's name and price given when it is new and never null."""
    out = F.lit(True)
    for spec in SOURCE_TABLES.values():
        fits = F.lit(True)
        for name, longest in spec.lengths:
            fits = fits & F.coalesce(F.char_length(value(name, "string")) <= longest, F.lit(True))
        if spec is PRODUCTS:
            given = has_key("price") | (F.col("action") == "insert")
            price = F.coalesce(F.abs(value("price", "decimal(12,2)")) < 10 ** 8, F.lit(False))
            named = has_key("name") | (F.col("action") == "insert")
            fits = fits & (~given | price) & (~named | value("name", "string").isNotNull())
        out = F.when(F.col("table_name") == spec.name, fits).otherwise(out)
    return out | ~F.col("action").isin("insert", "update")


def valid_requests(requests: DataFrame, table: str | None = None,
                   action: str | None = None) -> DataFrame:
    out = parse_requests(requests).where("valid")
    if table:
        out = out.where(F.col("table_name") == table)
    if action:
        out = out.where(F.col("action") == action)
    return out


def insert_rows(inserts: DataFrame, spec: TableSpec, run_ts: Mark) -> DataFrame:
    """Table rows of valid insert requests: given values, defaults for
    omitted keys (an explicit null stays null), ``request_id`` kept."""
    types = dict(spec.columns)
    defaults = dict(spec.defaults)
    cols = [F.col("request_id")]
    for c, t in spec.columns:
        if spec.key == ("id",) and c == "id":
            continue
        given = value(c, t) if c in dict(spec.payload) else F.lit(None).cast(t)
        if c in defaults:
            d = defaults[c]
            dv = ntz(run_ts) if d == "$run_ts" else F.lit(d).cast(t)
            given = F.when(has_key(c), given).otherwise(dv) if c in dict(spec.payload) else dv
        cols.append(given.cast(types[c]).alias(c))
    return inserts.select(*cols, "requested_at")


def insert_with_defaults(requests: DataFrame, run_ts: Mark) -> DataFrame:
    """New order rows from valid insert requests, with table defaults."""
    rows = insert_rows(valid_requests(requests, ORDERS.name, "insert"), ORDERS, run_ts)
    return rows.drop("requested_at")


def table_max_ids(*tables: tuple[TableSpec, DataFrame]) -> DataFrame:
    """(table_name, _max) of the key-assigning tables."""
    parts = [df.select(F.lit(spec.name).alias("table_name"), F.max("id").alias("_max"))
             for spec, df in tables]
    return reduce(DataFrame.unionByName, parts)


def assign_keys(rows: DataFrame, customers: DataFrame, orders: DataFrame,
                products: DataFrame | None = None) -> DataFrame:
    """Give rows (request_id, table_name, requested_at) ``id`` = largest id of
    their table + k for the k-th in (requested_at, request_id) order."""
    numbered = number_rows(rows, "table_name", ["requested_at", "request_id"])
    more = [] if products is None else [(PRODUCTS, products)]
    maxes = F.broadcast(table_max_ids((CUSTOMERS, customers), (ORDERS, orders), *more))
    return numbered.join(maxes, "table_name").withColumn(
        "id", (F.coalesce(F.col("_max"), F.lit(0)) + F.col("k")).cast("bigint")
    ).drop("_max", "k")


def key_requests(requests: DataFrame) -> DataFrame:
    """Valid inserts into the key-assigning tables."""
    return parse_requests(requests).where(
        F.col("valid") & (F.col("action") == "insert")
        & F.col("table_name").isin(CUSTOMERS.name, ORDERS.name)
    ).select("request_id", "table_name", "requested_at")


def capture_price(requests: DataFrame, products: DataFrame, run_ts: Mark) -> DataFrame:
    """New order lines from valid insert requests whose product exists, with
    the product's current price captured as ``price_at_time``."""
    rows = insert_rows(valid_requests(requests, LINES.name, "insert"), LINES, run_ts)
    prices = products.select(F.col("id").alias("product_id"), F.col("price").alias("_price"))
    return rows.join(prices, "product_id").select(
        "request_id", "order_id", "product_id", "quantity",
        F.col("_price").cast("decimal(12,2)").alias("price_at_time"))


def apply_updates(table: DataFrame, requests: DataFrame, spec: TableSpec,
                  run_ts: Mark, columns: list[str] | None = None) -> DataFrame:
    """Keyed updates: each column takes the value of the last valid update
    request that has its key, and every matched row gets ``updated_at`` =
    run time, even when no value changed.  Only ``columns`` take new values, when
    given."""
    payload = [c for c, _ in spec.payload if columns is None or c in columns]
    ups = valid_requests(requests, spec.name, "update")
    order = F.struct("requested_at", "request_id")
    aggs = [F.lit(True).alias("_touched")]
    for c in payload:
        t = dict(spec.columns)[c]
        aggs.append(F.max_by(F.struct(value(c, t).alias("v")),
                             F.when(has_key(c), order)).alias(f"_set_{c}"))
    per_row = ups.groupBy(F.col("row_id").alias("_rid")).agg(*aggs[1:]).withColumn(
        "_touched", F.lit(True))
    j = table.join(per_row, table.id == per_row._rid, "left")
    cols = []
    for c, _ in spec.columns:
        if c in payload:
            cols.append(F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_set_{c}.v"))
                        .otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(F.col("_touched"), ntz(run_ts)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def soft_delete(table: DataFrame, requests: DataFrame, spec: TableSpec,
                run_ts: Mark) -> DataFrame:
    """Valid deletes become tombstones: ``deleted_at`` = ``updated_at`` = run
    time; a repeat delete restamps; children and other rows are untouched."""
    keys = valid_requests(requests, spec.name, "delete").select(
        F.col("row_id").alias("_rid")).distinct().withColumn("_hit", F.lit(True))
    j = table.join(keys, table.id == keys._rid, "left")
    stamp = {c: F.when(F.col("_hit"), ntz(run_ts)).otherwise(F.col(c))
             for c in ("updated_at", "deleted_at")}
    return j.withColumns(stamp).select(*table.columns)


def cascade_purge(customers: DataFrame, orders: DataFrame, products: DataFrame,
                  lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows removed by valid purges, each once, as (table_name, id,
    product_id): a customer with its orders and their lines, a product with
    its lines."""
    def keys(table: str) -> DataFrame:
        return valid_requests(requests, table, "purge").select(
            F.col("row_id").alias("_rid")).distinct()

    gone_c = customers.join(keys(CUSTOMERS.name), customers.id == F.col("_rid"),
                            "left_semi").select("id")
    gone_o = orders.join(gone_c.select(F.col("id").alias("_cid")),
                         orders.customer_id == F.col("_cid"), "left_semi").select("id")
    gone_p = products.join(keys(PRODUCTS.name), products.id == F.col("_rid"),
                           "left_semi").select("id")
    pairs = lines.select("order_id", "product_id")
    gone_l = pairs.join(gone_o.select(F.col("id").alias("order_id")), "order_id",
                        "left_semi").unionByName(
        pairs.join(gone_p.select(F.col("id").alias("product_id")), "product_id",
                   "left_semi"))
    none = F.lit(None).cast("bigint")
    return (
        gone_c.select(F.lit(CUSTOMERS.name).alias("table_name"), "id",
                      none.alias("product_id"))
        .unionByName(gone_o.select(F.lit(ORDERS.name).alias("table_name"), "id",
                                   none.alias("product_id")))
        .unionByName(gone_p.select(F.lit(PRODUCTS.name).alias("table_name"), "id",
                                   none.alias("product_id")))
        .unionByName(gone_l.select(F.lit(LINES.name).alias("table_name"),
                                   F.col("order_id").alias("id"), "product_id"))
        .distinct()
    )


def first_holders(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that are first in (requested_at, request_id) order among the rows
    sharing their ``keys``; an aggregate per key value, joined back."""
    order = F.struct("requested_at", "request_id")
    firsts = rows.groupBy(*keys).agg(F.min(order).alias("_first"))
    j = rows.join(firsts, keys, "left")
    return j.where(F.col("_first") == order).drop("_first")


def insert_verdicts(requests: DataFrame, customers: DataFrame, orders: DataFrame,
                    products: DataFrame, lines: DataFrame, run_ts: Mark) -> DataFrame:
    """(request_id, table_name, verdict, id) for every insert request.

    Accepted when valid and: a customer's exact email is held by no customer
    and no earlier accepted insert, with name and email within their lengths;
    an order's owner exists (tombstones count) and its status fits; a line's
    order and product exist and the pair is neither stored nor inserted
    earlier; a product has a name and a price that fit.  Accepted customers, orders and
    products get consecutive new keys."""
    parsed = parse_requests(requests).where(F.col("action") == "insert")
    valid = parsed.where("valid")
    p_ok = valid.where((F.col("table_name") == PRODUCTS.name) & fits_columns())

    c_rows = insert_rows(valid.where(F.col("table_name") == CUSTOMERS.name), CUSTOMERS, run_ts)
    c_ok = c_rows.where((F.char_length("name") <= 100) & (F.char_length("email") <= 150))
    c_ok = c_ok.join(customers.select("email").distinct(), "email", "left_anti")
    c_ok = first_holders(c_ok, ["email"])

    o_rows = insert_rows(valid.where(F.col("table_name") == ORDERS.name), ORDERS, run_ts)
    o_ok = o_rows.where(F.coalesce(F.char_length("status") <= 50, F.lit(True))).join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")

    l_rows = insert_rows(valid.where(F.col("table_name") == LINES.name), LINES, run_ts)
    l_ok = (
        l_rows.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .join(lines.select("order_id", "product_id"), ["order_id", "product_id"], "left_anti")
    )
    l_ok = first_holders(l_ok, ["order_id", "product_id"])

    accepted = (
        c_ok.select("request_id", F.lit(CUSTOMERS.name).alias("table_name"), "requested_at")
        .unionByName(o_ok.select("request_id", F.lit(ORDERS.name).alias("table_name"),
                                 "requested_at"))
        .unionByName(p_ok.select("request_id", "table_name", "requested_at"))
    )
    keyed = assign_keys(accepted, customers, orders, products).select("request_id", "id")
    ok_ids = accepted.select("request_id").unionByName(l_ok.select("request_id")).withColumn(
        "_ok", F.lit(True))
    out = parsed.select("request_id", "table_name").join(ok_ids, "request_id", "left").join(
        keyed, "request_id", "left")
    return out.select(
        "request_id", "table_name",
        F.when(F.col("_ok"), "accepted").otherwise("rejected").alias("verdict"),
        F.col("id").cast("bigint").alias("id"),
    )
