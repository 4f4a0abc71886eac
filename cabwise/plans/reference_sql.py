"""DuckDB SQL that states independently what each report returns.

Each ``sql/NAME.sql`` file computes report NAME from a relation ``trips``;
``clean_trips.sql`` computes ``trips`` from the raw ``bookings`` table. Files
that read other raw tables name them directly; ``{trips_over:NAME}`` inside a
file stands for the cleaning of relation NAME instead of ``bookings``. :func:`reference_sql` gives the
complete statement over the raw tables. The report SQL is written in the plain
join and sub-query form, so it checks the fused Spark plans independently.
"""

from __future__ import annotations

from importlib import resources

# Statements over the raw tables only; they do not read ``trips``.
RAW_ONLY = {"clean_trips"}


def _text(name: str) -> str:
    return resources.files("cabwise.plans").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    lines = [line for line in sql.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    """Names that have reference SQL."""
    folder = resources.files("cabwise.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for ``name`` over raw tables registered under their names."""
    body = _strip_comments(_text(name))
    marker = "{trips_over:"
    if marker in body:
        start = body.index(marker)
        end = body.index("}", start)
        source = body[start + len(marker) : end]
        cleaned = _strip_comments(_text("clean_trips")).replace("FROM bookings", f"FROM {source}")
        return body[:start] + cleaned + body[end + 1 :]
    if name in RAW_ONLY or "trips" not in body.replace("trips.", ""):
        return body
    trips = _strip_comments(_text("clean_trips"))
    if body[:4].upper() == "WITH":
        return f"WITH trips AS (\n{trips}\n),{body[4:]}"
    return f"WITH trips AS (\n{trips}\n)\n{body}"
