"""Reference DuckDB queries for the plans that can be expressed in SQL, one file per plan.

The tests check each plan against these independent implementations. The queries favour clarity
over performance and expect each input table to be registered as a view of the same name.
"""

import re
from importlib.resources import files

# CTEs in the ``shared`` folder that queries can reference. Each may depend on earlier entries.
SHARED_CTES = (
    "station_products",
    "station_prices",
    "newest_prices",
    "stations",
    "nearby_products",
    "bulletin_prices",
    "benchmark",
    "named_runs",
    "landed_files",
    "checked_fields",
    "good_records",
    "offers",
    "day_prices",
    "loaded_station_prices",
    "price_cells",
    "statements",
    "current_statements",
)


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    file_names = (path.name for path in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return a plan's executable SQL statement, including its shared CTEs."""
    return with_shared_ctes(_read(f"{name}.sql"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on, directly or transitively."""
    ctes = []
    for cte_name in reversed(SHARED_CTES):
        if any(
            re.search(rf"\b(FROM|JOIN) {cte_name}\b", sql) for sql in (query, *ctes)
        ):
            ctes.insert(0, f"{cte_name} AS (\n{_read(f'shared/{cte_name}.sql')})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _read(path: str) -> str:
    return files(__name__).joinpath(path).read_text(encoding="utf-8")
