"""Small document tables with the odd rows that every operator must survive."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from clickstar.sources.tables import shared_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ("row", "count", "target", "copies", "threshold", "source_size", "removed_lines", "n_removed", "new_text", "id", "links")


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from (doc_id, text[, lang[, source]]) rows; the made-up further
    columns clash with names that operators use themselves."""

    def make(rows):
        full = [(*r, *[None] * (4 - len(r)), None) for r in rows]
        return spark.createDataFrame(full, SCHEMA).selectExpr("*", *[f"'x' as {c}" for c in CLASHING])

    return make


@pytest.fixture
def new_tables(spark):
    """A context that lists the names of tables which were stored inside it and
    are still there at its end."""

    @contextmanager
    def watch():
        folder = Path(shared_root(spark).removeprefix("file:")).parent
        before, names = set(folder.glob("*")), []
        yield names
        names += sorted(p.name.rpartition("-")[0] for p in set(folder.glob("*")) - before)

    return watch
