import random

import pytest

SYLLABLES = "ka lo mi ra tu ne so vi pe du".split()


@pytest.fixture
def prose():
    """Invented prose: ``prose(seed, n)`` gives n made-up words."""

    def write(seed: int, n: int, syllables=SYLLABLES) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(n))

    return write
