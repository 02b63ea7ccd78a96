import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, blank, repeated, very long, and without letters; two columns clash with results."""
    prose = "the old river runs past the quiet mill and the green hill where two roads meet at noon"
    texts = [None, "", " \n\t ", prose, prose, prose + " again", "12 %% 34", "x", "word " * 30_000, "Ünï çödé " * 9]
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or ""), 0.5, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, component_id string")
