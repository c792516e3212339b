"""DuckDB SQL stating what some jobs return.

``sql/*.sql`` run over the folder's own tables registered as views under their names.
``sql/state/*.sql`` run over the state a run derives from them (the views ``facts``,
``blacklist``, ``clients_h``, ``accounts_h``, ``cards_h`` and ``terminals_h``, plus the
``_``-prefixed view definitions ``enriched`` and ``chain``); a ``-- state: DAY`` first line names
the last file day the state covers, otherwise it covers every file. Each file is named for the
job it describes.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

ORACLES: dict[str, str] = {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}

STATE_VIEWS: dict[str, str] = {p.stem[1:]: p.read_text() for p in sorted((_SQL_DIR / "state").glob("_*.sql"))}
STATE_ORACLES: dict[str, str] = {p.stem: p.read_text() for p in sorted((_SQL_DIR / "state").glob("*.sql"))
                                 if not p.stem.startswith("_")}


def state_day(sql: str) -> str | None:
    """The last file day a state statement needs, from its ``-- state:`` line."""
    first = sql.lstrip().splitlines()[0] if sql.strip() else ""
    return first.split(":", 1)[1].strip() if first.startswith("-- state:") else None
