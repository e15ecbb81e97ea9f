"""Small made-up documents with copies, near copies, shared passages and odd rows."""

import random

SCHEMA = "doc_id BIGINT, text STRING, key STRING, lines INT"


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdeéß漢") for _ in range(r.randint(2, 7))) for _ in range(n)]


def documents() -> list[tuple]:
    """Rows whose extra columns bear names that the operators use themselves."""
    passage, base = words(1, 45), words(2, 120)
    texts = [
        " ".join(base),
        " ".join(base),  # a copy
        " ".join([*base[:60], "changed", *base[61:]]),  # a near copy
        " ".join([*words(3, 30), *passage, *words(4, 10)]),
        " ".join([*words(5, 7), *passage, *words(6, 3)]),
        " ".join(passage + passage),  # repeats itself
        None,
        "",
        " \n\t ",
        "one",
        "three short words",
        "three short words",
        "x" * 50_000,
        "\n".join([" ".join(base[:30]), "", " ".join(passage)]),
        " ".join(words(7, 6_000)),
    ]
    return [(i, t, "k", 1) for i, t in enumerate(texts)]
