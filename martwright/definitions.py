"""Reference SQL definitions of the queries, used to validate the Spark jobs' results.

Each ``<query>.sql`` is stored next to its query's code and is written for DuckDB, with the dataset
folder's tables registered as views. It may use the shared CTEs defined in ``terms.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_COMMON_TERMS_PATH = _PACKAGE_DIR / "terms.sql"


def list_query_definitions() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by query name."""
    return {
        path.stem: path
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path != _COMMON_TERMS_PATH
    }


def load_query_definition(query_name: str) -> str:
    """Return the complete SQL statement that defines ``query_name``."""
    return with_common_terms(
        list_query_definitions()[query_name].read_text(encoding="utf-8")
    )


def with_common_terms(statement: str) -> str:
    """Wrap ``statement`` so that the shared CTEs in ``terms.sql`` are in scope."""
    return (
        f"{_COMMON_TERMS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
    )
