"""Small tables that the tests make up, with the odd rows every operator must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, code string, key string, at int"
PROSE = "The river ran past the old mill and the children counted boats until evening came."


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, letterless, repeated and very long texts; a null id;
    column names that operators use themselves."""
    texts = [PROSE, PROSE.replace(" ", "  "), PROSE.upper(), None, "", " \n\t ", "12 34 !?", "word " * 60_000, "a" * 50_000,
             "İΣς é 𝔘 😀 <|endoftext|> x", PROSE + " More.", PROSE]
    rows = [(i, t, "en", None, None, "c", "k", i) for i, t in enumerate(texts)]
    rows += [rows[0], (None, PROSE, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
