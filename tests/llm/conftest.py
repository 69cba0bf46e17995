"""Helpers of the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def make(rows):
        rows = [(*r, None, None)[:4] for r in rows]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")

    return make
