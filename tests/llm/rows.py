"""Small made-up tables for the corpus tests."""

import random

# Made-up words, so that texts are long enough to compare without being real prose.
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "su", "ta", "ve", "zo") for b in ("ran", "lim", "dor", "pel", "tus", "")]


def text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, rows):
    """(doc_id, text) rows plus columns whose names could clash with an operator's own."""
    full = [(i, t, "en", None if i is None or i % 5 == 0 else f"s{i % 3}", len(t or ""), 1.5, "x") for i, t in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "score double, key string")


def odd_documents(spark):
    """Null, empty and blank texts, repeated rows, copies in other case, near copies, a very long word and text."""
    base = text(1, 60)
    rows = [(1, base), (2, base.upper()), (3, base + " extra"), (4, None), (5, ""), (6, " \n\t "), (7, "one two"),
            (8, "ONE two"), (9, "É"), (10, "é"), (11, text(2, 3000)), (12, "w" * 300_000), (13, text(2, 3000) + " end"),
            (14, text(3, 40) + "\nline two\n"), (15, text(3, 40) + "\nline two\n"), (15, text(3, 40) + "\nline two\n")]
    return documents(spark, rows)
