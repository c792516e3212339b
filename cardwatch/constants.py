"""Fixed values of the warehouse model."""

from __future__ import annotations

from dataclasses import dataclass, field

# End date of an open (current) version, and the "never expires" value of a missing passport expiry.
OPEN_END = "2999-12-31 00:00:00"
# Seed value of a watermark that has never been advanced.
WATERMARK_SEED = "1900-01-01 00:00:00"
# Database name carried by every watermark row.
DWH = "DWH"

# Watermark names, one per loaded warehouse table.
WM_ACCOUNTS = "DIM_ACCOUNTS_HIST"
WM_CARDS = "DIM_CARDS_HIST"
WM_CLIENTS = "DIM_CLIENTS_HIST"
WM_TERMINALS = "DIM_TERMINALS_HIST"
WM_BLACKLIST = "FACT_PASSPORT_BLACKLIST"
WM_TRANSACTIONS = "FACT_TRANSACTIONS"
WATERMARK_TABLES = (WM_ACCOUNTS, WM_CARDS, WM_CLIENTS, WM_TERMINALS, WM_BLACKLIST, WM_TRANSACTIONS)

# Feed names as they start the daily file names, e.g. transactions_01022025.txt.
FEED_TRANSACTIONS = "transactions"
FEED_BLACKLIST = "passport_blacklist"
FEED_TERMINALS = "terminals"
FEEDS = (FEED_TRANSACTIONS, FEED_BLACKLIST, FEED_TERMINALS)

# Result values of an operation.
RESULT_SUCCESS = "SUCCESS"
RESULT_REJECT = "REJECT"

# Fraud report event types.
EVENT_PASSPORT = "1"
EVENT_CONTRACT = "2"
EVENT_CITY_HOP = "3"
EVENT_AMOUNT_GUESSING = "4"

# Largest gap, in seconds, between two transactions in different cities that the city rule flags
# (the gap must be strictly smaller).
CITY_HOP_MAX_GAP_SECONDS = 3600


@dataclass(frozen=True)
class Dimension:
    """A type-2 dimension: its source table, business key and tracked attributes."""

    name: str
    source_table: str | None
    history_table: str
    watermark: str
    key: str
    attributes: tuple[str, ...]
    # Source column -> history column renames.
    renames: dict[str, str] = field(default_factory=dict)

    @property
    def source_key(self) -> str:
        for src, dst in self.renames.items():
            if dst == self.key:
                return src
        return self.key

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes]


CLIENTS = Dimension(
    name="clients",
    source_table="bank_clients",
    history_table="dim_clients_hist",
    watermark=WM_CLIENTS,
    key="client_id",
    attributes=("last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
                "passport_valid_to", "phone"),
)
ACCOUNTS = Dimension(
    name="accounts",
    source_table="bank_accounts",
    history_table="dim_accounts_hist",
    watermark=WM_ACCOUNTS,
    key="account_num",
    attributes=("valid_to", "client"),
    renames={"account": "account_num"},
)
CARDS = Dimension(
    name="cards",
    source_table="bank_cards",
    history_table="dim_cards_hist",
    watermark=WM_CARDS,
    key="card_num",
    attributes=("account_num",),
    renames={"account": "account_num"},
)
TERMINALS = Dimension(
    name="terminals",
    source_table=None,
    history_table="dim_terminals_hist",
    watermark=WM_TERMINALS,
    key="terminal_id",
    attributes=("terminal_type", "terminal_city", "terminal_address"),
)
SOURCE_DIMENSIONS = {d.name: d for d in (CLIENTS, ACCOUNTS, CARDS)}
DIMENSIONS = {d.name: d for d in (CLIENTS, ACCOUNTS, CARDS, TERMINALS)}
