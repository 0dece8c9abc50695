import os

import pytest

# Python workers import the library, whatever folder the tests start in.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.abspath(f"{os.path.dirname(__file__)}/../.."), *filter(None, [os.environ.get("PYTHONPATH")])]
)


@pytest.fixture()
def texts():
    """Odd texts: none, empty, short, long, repeated, with rare white space and non-ASCII letters."""
    base = " ".join(f"word{i} Thé" for i in range(60))
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE  two"), (6, base), (7, base), (7, base),
        (8, base.upper().replace("É", "é") + " tail"), (9, base + " other end with more words than before, " * 3),
        (None, base), (10, "a b c d e f g h i j k l m n " * 4), (11, "x" * 300_000),
        (12, "line of words\n" * 30), (13, "𐍈 日本 ### $$ \\ é " * 9),
    ]
