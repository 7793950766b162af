import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, signals string, kept int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs or texts, with two extra columns whose names
    operators might use themselves."""
    def make(rows, lang="en"):
        rows = [r if isinstance(r, tuple) else (k, r) for k, r in enumerate(rows)]
        return spark.createDataFrame(
            [(i, t, lang, "s", len(t) if t is not None else None, "x", None) for i, t in rows], COLUMNS)

    return make


#: Texts that break careless code; all made up for the tests.
ODD_TEXTS = [None, "", " ", "\n\n\n", "a", "a b", "word " * 5000, "x" * 50_000, "é̊ \x1c\x85 　 中文 \U0001F600",
             "same line\nsame line\nsame line", "same line\nsame line\nsame line", "+" * 3000 + "1" * 3000, "@" * 2000]
