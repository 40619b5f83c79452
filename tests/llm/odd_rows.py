"""Small document tables with the odd cases every text operator must take."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size int, bits string, piece string, found string, mix_rule string, row int, draw int, base int, spans int"

PLAIN = "the quick brown fox jumps over the lazy dog while seven bright birds watch from a tall green tree near the river"
TEXTS = [
    PLAIN, PLAIN, PLAIN.upper(), None, "", "  \n\t ", "word", "Éa 漢字 😀 wörds", PLAIN + " again", "x" * 5000,
    " ".join(f"w{i}" for i in range(3000)), "a b c\na b c\na b c", "1234 !? ...",
]


def odd_documents(spark):
    """Nulls in every column, repeated rows, ties, a very long word and text, and extra columns whose names clash."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, None, 7, "b", "p", "f", "m", 1, 2, 3, 4) for i, t in enumerate(TEXTS)]
    rows += [rows[0], rows[6], (None, PLAIN, *[None] * 12), (*[None] * 14,)]
    return spark.createDataFrame(rows, DOCUMENTS)


def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
