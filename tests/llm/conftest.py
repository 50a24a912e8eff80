import random

import pytest


@pytest.fixture
def made_up_texts():
    """Texts made up for the tests: random words, exact and near copies,
    short, empty and null ones."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(60):
        base = rng.choices(vocabulary, k=rng.choice([3, 6, 9, 40, 120, 300]))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" \n".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    texts += ["", None, " \t\n", "one", "One", "ONE\x0b", "one two", texts[0], texts[0]]
    rng.shuffle(texts)
    return texts
