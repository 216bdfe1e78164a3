"""Tables for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Rows of (doc_id, text) as a table that also has columns named like results."""

    def make(rows):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        return table.selectExpr("*", "'kept' as source", "7 as N_WORDS", "array('x') as items", "1.5 as score",
                                "2 as component", "3 as length")

    return make
