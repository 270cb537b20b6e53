"""Odd corpus rows that every operator has to take."""

from __future__ import annotations

import os

import pytest

#: Made up for the tests: null, empty and blank texts, repeats, odd letters and one long text.
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "the same words again and again the same words again and again",
    "the same words again and again the same words again and again",
    "Σίσυφος “quoted” naïve ÉCOLE\x00 end\x1c.\n\nLast line",
    "don't 'll we'LL 123 45.6 ### $$ <b>&amp;</b>",
    "word " * 40_000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with a column that clashes with outputs, a repeated row and a null id."""
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "kept as it is") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no id here", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")


@pytest.fixture()
def corpus_dir(tmp_out, odd_docs):
    """A data folder with the odd rows as its documents."""
    odd_docs.write.parquet(os.path.join(tmp_out, "documents.parquet"))
    return tmp_out


@pytest.fixture()
def empty_dir(tmp_out, odd_docs):
    """A data folder without any document."""
    odd_docs.limit(0).write.parquet(os.path.join(tmp_out, "documents.parquet"))
    return tmp_out
