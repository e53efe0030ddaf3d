import pytest

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti") for b in ("ban", "del", "fir", "gom", "hus")]


def prose(start: int, n: int) -> str:
    """Made-up text of n words; different starts give different texts."""
    return " ".join(WORDS[(start * 7 + i * i + start * i) % len(WORDS)] + str((start * i) % 5) for i in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    def make(rows, schema="doc_id long, text string, source string"):
        return spark.createDataFrame(rows, schema)

    return make
