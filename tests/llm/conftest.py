from __future__ import annotations

import pytest

TEXT = "doc_id long, text string, lang string, source string, n_chars long, row long"


@pytest.fixture
def documents(spark):
    """Builds documents from texts (or ``(id, text, source)``); every text here is made up for the tests."""

    def build(*rows):
        rows = [r if isinstance(r, tuple) else (i, r, "a") for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", s, len(t or ""), 7) for i, t, s in rows], TEXT)

    return build
