"""Fixed schemas of the input tables.

Tables are always read with these schemas, never inferred, so a changed file
fails loudly on entry instead of silently changing a type mid-run.
Money and quantities are ``decimal(18,6)``; times are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 6)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRI = _struct(
    ("pri_nbr", LongType()),
    ("pri_customerid", StringType()),
    ("pri_assy", StringType()),
    ("pri_customer", StringType()),
    ("pri_date", StringType()),
    ("pri_length", MONEY),
    ("pri_part", StringType()),
    ("pri_firstname", StringType()),
    ("pri_um", StringType()),
    ("pri_newcostchk", StringType()),
    ("pri_tbprice", MONEY),
    ("pri_perqty", MONEY),
    ("pri_cost", MONEY),
    ("pri_clcost", MONEY),
    ("pri_costflag", StringType()),
    ("pri_newdate", TimestampNTZType()),
    ("pri_confirmdate", TimestampNTZType()),
    ("pri_verifydate", TimestampNTZType()),
)

ASP = _struct(
    ("asp_id", StringType()),
    ("asp_vendormaterialno", StringType()),
    ("asp_purprice", MONEY),
    ("asp_pricecal", StringType()),
    ("asp_currency", StringType()),
    ("asp_location", StringType()),
    ("asp_user", StringType()),
)

ASPNUM = _struct(
    ("aspnum_id", StringType()),
    ("aspnum_num", StringType()),
    ("aspnum_price", MONEY),
    ("aspnum_pricecal", StringType()),
    ("aspnum_currency", StringType()),
)

ODI = _struct(
    ("odi_nbr", LongType()),
    ("odi_customerid", StringType()),
    ("odi_customer", StringType()),
    ("odi_price", MONEY),
)

PRICE_SOURCE = _struct(
    ("pri_customerid", StringType()),
    ("pri_assy", StringType()),
    ("pri_customer", StringType()),
    ("pri_convcost", MONEY),
    ("pri_pricost", MONEY),
)

LINKS = _struct(
    ("pri_nbr", LongType()),
    ("asp_id", StringType()),
    ("asp_vendormaterialno", StringType()),
)

PRICE_OVERRIDES = _struct(
    ("override_id", LongType()),
    ("asp_id", StringType()),
    ("asp_vendormaterialno", StringType()),
    ("new_price", MONEY),
    ("requested_at", TimestampNTZType()),
    ("reason", StringType()),
)

REQUESTS = _struct(
    ("sample_ts", TimestampNTZType()),
    ("session_id", LongType()),
    ("dbname", StringType()),
    ("status", StringType()),
    ("command", StringType()),
    ("wait_type", StringType()),
    ("wait_time", LongType()),
    ("blocking_session_id", LongType()),
    ("cpu_time", LongType()),
    ("total_elapsed_time", LongType()),
    ("reads", LongType()),
    ("writes", LongType()),
    ("logical_reads", LongType()),
    ("batch_text", StringType()),
    ("statement_start_offset", IntegerType()),
    ("statement_end_offset", IntegerType()),
)

SESSIONS = _struct(
    ("sample_ts", TimestampNTZType()),
    ("session_id", LongType()),
    ("dbname", StringType()),
    ("login_name", StringType()),
    ("host_name", StringType()),
    ("program_name", StringType()),
    ("status", StringType()),
    ("open_transaction_count", IntegerType()),
    ("last_command", StringType()),
)

# Repair queue of master-price keys, as persisted between batches.
CANDIDATES = _struct(
    ("pri_customerid", StringType()),
    ("pri_assy", StringType()),
    ("new_price", MONEY),
    ("impact_pri_rows", LongType()),
)

SCHEMAS: dict[str, StructType] = {
    "pri": PRI,
    "pri_prev": PRI,
    "asp": ASP,
    "aspnum": ASPNUM,
    "odi": ODI,
    "pri_aspupdate1": PRICE_SOURCE,
    "links": LINKS,
    "price_overrides": PRICE_OVERRIDES,
    "requests": REQUESTS,
    "sessions": SESSIONS,
    "candidates": CANDIDATES,
}

