"""Typing order records and computing revenue from them.

The revenue jobs join orders to the customer file by customer id. Orders are
summed per customer key *before* the join: the partial aggregate runs map-side,
so a customer holding a large share of all orders becomes one row per task
before any shuffle, and the join then sees at most one row per key and side.
The result equals joining every order to every matching customer row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.casts import finite_or_null, integer_part, lenient_double, lenient_int, lenient_timestamp
from streamtally.functions.payloads import (CORRUPT_FIELD, TYPED_FIELDS, WIRE_FIELDS, as_written, is_json_object,
                                            parse_order_columns, payload_text, plain_values)

RECORD_COLUMNS = ("partition", "offset", "timestamp")
ID_FIELDS = ("order_id", "product_id", "customer_id")  # kept as text


def type_wire_fields(cells: Column) -> list[Column]:
    """The nine typed order columns from a struct of nine text cells."""
    return [
        cells["order_id"].alias("order_id"),
        lenient_timestamp(cells["created_at"]).alias("created_at"),
        cells["product_id"].alias("product_id"),
        lenient_int(cells["quantity"]).alias("quantity"),
        lenient_double(cells["subtotal"]).alias("subtotal"),
        lenient_double(cells["discount"]).alias("discount"),
        lenient_double(cells["total"]).alias("total"),
        lenient_double(cells["tax"]).alias("tax"),
        cells["customer_id"].alias("customer_id"),
    ]


def decode_payload(records: DataFrame, keep: Sequence[str] = RECORD_COLUMNS,
                   value: str = "value") -> DataFrame:
    """Message value as text, parsed once, with a flag for a usable JSON object.

    The text is checked before it is parsed into columns: filters on these columns stay above the parsing,
    and would otherwise repeat the check wherever they use a field.
    """
    text = payload_text(F.col(value))
    return (records
            .select(*keep, text.alias("_text"), plain_values(text).alias("_plain"))
            .select("*", is_json_object(F.col("_plain")).alias("_whole"))
            .select(*keep, "_text", "_whole", parse_order_columns(F.col("_plain")))
            .withColumns({f: as_written(F.col("_text"), f) for f in ID_FIELDS})
            .withColumn("_is_object", F.col("_whole") & F.col(CORRUPT_FIELD).isNull()))


def typed_orders(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Nine typed order columns per message record, repeats included.

    A payload that is null, empty, invalid UTF-8 or not a JSON object gives a
    row of nulls. ``keep`` names record columns (such as partition and offset)
    to carry along in front.
    """
    decoded = decode_payload(records, keep=keep)
    cells = F.struct(*[F.when(F.col("_is_object"), F.col(f)).alias(f) for f in WIRE_FIELDS])
    return decoded.select(*keep, *type_wire_fields(cells))


def quarantine(records: DataFrame, keep: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Records whose payload is not a usable JSON object, with their raw text and a reason."""
    decoded = decode_payload(records, keep=keep)
    value_len = F.length(F.col("_text"))
    reason = (F.when(F.col("_text").isNull(), F.lit("null"))
              .when(value_len == 0, F.lit("empty"))
              .otherwise(F.lit("malformed")))
    return (decoded.where(~F.col("_is_object"))
            .select(*keep, F.make_valid_utf8(F.col("_text")).alias("raw"), reason.alias("reason")))


def customer_key(c: Column | str = "customer_id") -> Column:
    """Join key of an order: trimmed text of optional sign, digits, optional '.' and
    digits, read as its integer part; null for anything else."""
    return integer_part(F.col(c) if isinstance(c, str) else c, "bigint", trim=True)


def keyed_amounts(orders: DataFrame, key_col: str = "customer_id", extra: Sequence[Column] = ()) -> DataFrame:
    """Orders reduced to (key, finite total[, extra]) for rows that have a key."""
    return (orders
            .select(customer_key(key_col).alias("key"), finite_or_null(F.col("total")).alias("amount"), *extra)
            .where(F.col("key").isNotNull()))


def revenue_per_key(orders: DataFrame, by: Sequence[Column] = (), key_col: str = "customer_id") -> DataFrame:
    """Revenue and order count per order key (and optional extra grouping columns).

    ``revenue`` skips null and NaN totals and is null when none remain.
    """
    keyed = keyed_amounts(orders, key_col, extra=by)
    group_cols = [c for c in keyed.columns if c != "amount"]
    return keyed.groupBy(*group_cols).agg(F.sum("amount").alias("revenue"),
                                          F.count(F.lit(1)).alias("orders"))


def one_row_per_customer(customers: DataFrame) -> DataFrame:
    """``(key, source, state)``: the value that all rows of a customer share, null where they differ."""
    def shared(name: str):
        same = (F.min(name) == F.max(name)) & (F.count(name) == F.count(F.lit(1)))
        return F.when(same, F.min(name)).alias(name)
    return (customers.where("customer_id is not null").groupBy(F.col("customer_id").alias("key"))
            .agg(shared("source"), shared("state")))


def join_customers(per_key: DataFrame, customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Inner join of per-key aggregates to every customer row with that id."""
    dim = customers.select(F.col("customer_id").alias("key"), *columns).where(F.col("key").isNotNull())
    return per_key.join(dim, "key", "inner")


def salted_join(rows: DataFrame, dim: DataFrame, keys: Sequence[str], salts: int = 16) -> DataFrame:
    """Inner join of many ``rows`` to a much smaller ``dim`` on ``keys``, a hot key dealt to ``salts`` tasks.

    Every row gets one salt from its values, and ``dim`` is repeated for each salt. Rows that are equal
    in all columns stay together. Works on streams, where skewed joins aren't split at run time.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    repeated = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(repeated, [*keys, "_salt"]).drop("_salt")


def join_orders(orders: DataFrame, customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Inner join of single orders, by ``key``, to every customer row with that id."""
    dim = customers.select(F.col("customer_id").alias("key"), *columns).where(F.col("key").isNotNull())
    return salted_join(orders, dim, ["key"])


def revenue_by(orders: DataFrame, customers: DataFrame, by: Sequence[str] = ("source", "state"),
               order_groups: Sequence[Column] = ()) -> DataFrame:
    """Revenue and joined-row count per customer attribute (and order-side groups).

    Equivalent to joining each order to every customer row with its key and
    summing; pre-aggregation per key keeps the shuffle and the join skew-free.
    """
    per_key = revenue_per_key(orders, by=order_groups)
    joined = join_customers(per_key, customers, by)
    order_names = [c for c in per_key.columns if c not in ("key", "revenue", "orders")]
    return (joined.groupBy(*order_names, *by)
            .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders")))


def sales_totals(orders: DataFrame, customers: DataFrame, by: Sequence[str] = ("source", "state")) -> DataFrame:
    """All-time revenue per customer attribute as ``total_sum_amount``."""
    return revenue_by(orders, customers, by).select(*by, F.col("revenue").alias("total_sum_amount"))


def latest_orders(typed: DataFrame) -> DataFrame:
    """The latest record of each order id by broker timestamp, partition and offset, which ``typed`` carries."""
    values = [c for c in TYPED_FIELDS if c != "order_id"]
    latest = F.max_by(F.struct(*values), F.struct("timestamp", "partition", "offset")).alias("_r")
    return (typed.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(latest)
            .select(*[F.col("order_id") if c == "order_id" else F.col(f"_r.{c}").alias(c) for c in TYPED_FIELDS]))


def sequenced_orders(typed: DataFrame) -> DataFrame:
    """Orders of a known shape for per-customer histories: with a customer ``key``, a creation time and an order id."""
    return (typed.withColumn("key", customer_key())
            .where(F.col("key").isNotNull() & F.col("created_at").isNotNull() & F.col("order_id").isNotNull()))


def first_copies(records: DataFrame) -> DataFrame:
    """One record per distinct value: the earliest by broker timestamp, partition,
    offset, with the number of copies. Copies share bytes, so the kept record's
    typed columns are those of every copy."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return (records.groupBy("value").agg(first, F.count(F.lit(1)).alias("copies"))
            .select(F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"),
                    F.col("first.timestamp").alias("timestamp"), "value", "copies"))


__all__ = ["typed_orders", "quarantine", "customer_key", "revenue_by", "sales_totals",
           "revenue_per_key", "join_customers", "first_copies", "decode_payload", "type_wire_fields",
           "CORRUPT_FIELD", "TYPED_FIELDS"]
