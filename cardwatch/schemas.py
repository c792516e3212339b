"""Fixed schemas of the feeds and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


HISTORY_COLUMNS = (("effective_from", TS), ("effective_to", TS), ("deleted_flg", S))

# Daily file feeds, every field as text, in file order.
TRANSACTION_LINE = _struct(("trans_id", S), ("trans_date", S), ("amt", S), ("card_num", S),
                           ("oper_type", S), ("oper_result", S), ("terminal", S))
BLACKLIST_LINE = _struct(("entry_dt", S), ("passport_num", S))
TERMINAL_LINE = _struct(("terminal_id", S), ("terminal_type", S), ("terminal_city", S),
                        ("terminal_address", S))

# Bank source tables.
BANK_CLIENTS = _struct(("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
                       ("date_of_birth", TS), ("passport_num", S), ("passport_valid_to", TS),
                       ("phone", S), ("create_dt", TS), ("update_dt", TS))
BANK_ACCOUNTS = _struct(("account", S), ("valid_to", TS), ("client", S), ("create_dt", TS),
                        ("update_dt", TS))
BANK_CARDS = _struct(("card_num", S), ("account", S), ("create_dt", TS), ("update_dt", TS))

# Warehouse tables.
DIM_CLIENTS_HIST = _struct(("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
                           ("date_of_birth", TS), ("passport_num", S), ("passport_valid_to", TS),
                           ("phone", S), *HISTORY_COLUMNS)
DIM_ACCOUNTS_HIST = _struct(("account_num", S), ("valid_to", TS), ("client", S), *HISTORY_COLUMNS)
DIM_CARDS_HIST = _struct(("card_num", S), ("account_num", S), *HISTORY_COLUMNS)
DIM_TERMINALS_HIST = _struct(("terminal_id", S), ("terminal_type", S), ("terminal_city", S),
                             ("terminal_address", S), *HISTORY_COLUMNS)
FACT_TRANSACTIONS = _struct(("trans_id", S), ("trans_date", TS), ("card_num", S), ("oper_type", S),
                            ("amt", T.DecimalType(11, 2)), ("oper_result", S), ("terminal", S))
FACT_PASSPORT_BLACKLIST = _struct(("entry_dt", TS), ("passport_num", S))
META_LOADING = _struct(("dbname", S), ("tablename", S), ("last_update", TS))
REP_FRAUD = _struct(("event_dt", TS), ("passport", S), ("fio", S), ("phone", S), ("event_type", S),
                    ("report_dt", TS))

WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "dim_accounts_hist": DIM_ACCOUNTS_HIST,
    "dim_cards_hist": DIM_CARDS_HIST,
    "dim_clients_hist": DIM_CLIENTS_HIST,
    "dim_terminals_hist": DIM_TERMINALS_HIST,
    "fact_transactions": FACT_TRANSACTIONS,
    "fact_passport_blacklist": FACT_PASSPORT_BLACKLIST,
    "meta_loading": META_LOADING,
    "rep_fraud": REP_FRAUD,
}

HISTORY_SCHEMAS = {
    "clients": DIM_CLIENTS_HIST,
    "accounts": DIM_ACCOUNTS_HIST,
    "cards": DIM_CARDS_HIST,
    "terminals": DIM_TERMINALS_HIST,
}


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty, typed DataFrame."""
    return spark.createDataFrame([], schema)
