"""Oracle SQL for DuckDB, one ``.sql`` file per query beside its job module.

Each file states what its query returns over the tables registered as views
under their own names.  Files may include the shared decoding of the change
topic with the token ``{{decoded_records}}``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDES = ("decoded_records", "valid_requests", "deliveries")


def oracle_queries() -> dict[str, str]:
    parts = {name: (_HERE / "sql" / f"{name}.sql").read_text() for name in _INCLUDES}
    out = {}
    for path in sorted([*_HERE.glob("*.sql"), *(_HERE.parent / "streaming").glob("*.sql")]):
        text = path.read_text()
        while "{{" in text:
            for name, body in parts.items():
                text = text.replace("{{" + name + "}}", body)
        out[path.stem] = text
    return out
