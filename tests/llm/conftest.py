import pytest

SCHEMA = "doc_id long, text string, lang string, source string, bucket int, component string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents whose extra columns clash with names that the operators use."""
    def build(*rows):
        return spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in rows], SCHEMA)
    return build


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences of distinct words."""
    def build(start, n):
        return " ".join(f"w{start + k:05d}x" for k in range(n))
    return build
