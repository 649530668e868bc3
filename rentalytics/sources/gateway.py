"""Landed payment-gateway replies, parsed into the payment attempts of each order.

The gateway answers a lookup by order id with a JSON array of attempts. Replies are
landed beside the other tables (``gateway_responses``: order_id, http_status, body)
instead of being fetched per row while a report runs.

Parsing the JSON text is the one step done in Python: ids and amounts must be compared
and reported exactly as the gateway wrote them, and both of Spark's readers rewrite
numbers (``2473.20`` becomes ``2473.2``); ``from_json`` also cannot tell a JSON null
from an absent amount. The helper runs on the executors over Arrow batches
(``mapInArrow``) and returns each reply's attempts as an array; choosing an attempt,
exploding and joining stay in Spark.
"""

from __future__ import annotations

import json
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reject_constant(token):
    raise ValueError(f"not JSON: {token}")


class _Number(str):
    """A JSON number, kept as it was written."""


def _json(value):
    """JSON text of a nested value, with its numbers as they were written."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, list):
        return f"[{','.join(map(_json, value))}]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_json(v)}" for k, v in value.items()) + "}"
    return json.dumps(value)


def _as_text(value):
    """Text of a JSON value: strings as they are, numbers in their JSON spelling."""
    if value is None:
        return None
    if isinstance(value, str):
        # JSON may escape half a surrogate pair, which no UTF-8 text can hold.
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return _json(value)


def parse_reply(body):
    """Attempts of one reply, or None unless it is a non-empty JSON array of objects."""
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(doc, list) or not doc or not all(isinstance(a, dict) for a in doc):
        return None
    attempts = []
    for a in doc:
        details = a.get("payment_gateway_details")
        nested = details.get("gateway_payment_id") if isinstance(details, dict) else None
        if "payment_amount" not in a:
            kind = "absent"
        elif a["payment_amount"] is None:
            kind = "null"
        elif isinstance(a["payment_amount"], str):
            kind = "text"
        else:
            kind = "other"
        attempts.append({
            "cf_payment_id": _as_text(a.get("cf_payment_id")),
            "nested_payment_id": _as_text(nested),
            "payment_status": _as_text(a.get("payment_status")),
            "amount_text": _as_text(a.get("payment_amount")),
            "amount_kind": kind,
        })
    return attempts


# The executors' Python workers may not have this package installed; shipping this
# module's code with the task (by value) keeps the helper self-contained.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

ATTEMPT_FIELDS = ["cf_payment_id", "nested_payment_id", "payment_status", "amount_text", "amount_kind"]
ATTEMPT_STRUCT = T.StructType([T.StructField(name, T.StringType(), True) for name in ATTEMPT_FIELDS])
REPLY_ATTEMPTS = T.StructType([T.StructField("order_id", T.StringType(), True),
                               T.StructField("attempts", T.ArrayType(ATTEMPT_STRUCT, True), True)])


def parse_reply_batches(batches):
    """Arrow batches of (order_id, body) in; (order_id, attempts) out for usable replies."""
    import pyarrow as pa

    for batch in batches:
        orders = batch.column("order_id").to_pylist()
        bodies = batch.column("body").to_pylist()
        kept, offsets = [], [0]
        fields = {name: [] for name in ATTEMPT_FIELDS}
        for order_id, body in zip(orders, bodies):
            attempts = parse_reply(body)
            if not attempts:
                continue
            kept.append(order_id)
            for attempt in attempts:
                for name in ATTEMPT_FIELDS:
                    fields[name].append(attempt[name])
            offsets.append(offsets[-1] + len(attempts))
        structs = pa.StructArray.from_arrays([pa.array(fields[n], pa.string()) for n in ATTEMPT_FIELDS],
                                             names=ATTEMPT_FIELDS)
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
        yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), lists], names=["order_id", "attempts"])


def reply_attempts(gateway_responses: DataFrame) -> DataFrame:
    """One row per usable reply: its order_id and its attempts, in reply order.

    A reply is usable when its http_status is 2xx and its body is a non-empty JSON array
    of objects; other replies (errors, malformed text, ``[]``, a lone object) are dropped.
    The attempts of one order stay together in one row, as they arrived.
    """
    ok = gateway_responses.filter(F.col("http_status").between(200, 299)
                                  & F.col("order_id").isNotNull() & F.col("body").isNotNull())
    return ok.select("order_id", "body").mapInArrow(parse_reply_batches, REPLY_ATTEMPTS)


def gateway_attempts(gateway_responses: DataFrame, with_kind: bool = False) -> DataFrame:
    """One row per attempt of every usable reply, with its 0-based position."""
    flat = reply_attempts(gateway_responses).select(
        "order_id", F.posexplode("attempts").alias("position", "a"))
    cols = ["order_id", F.col("position").cast("int").alias("position"),
            *[F.col(f"a.{n}").alias(n) for n in ATTEMPT_FIELDS if n != "amount_kind"]]
    if with_kind:
        cols.append(F.col("a.amount_kind").alias("amount_kind"))
    return flat.select(*cols)
