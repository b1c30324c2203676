import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, blank, very long, repeated and tied rows, clashing extra columns."""
    long_text = " ".join(f"word{i % 977}" for i in range(30_000))
    prose = " ".join(f"w{i}" for i in range(120))
    rows = [(1, prose, "en", "a"), (2, prose, "en", "a"), (2, prose, "en", "a"), (3, prose + " tail", None, None),
            (4, None, "en", "b"), (5, "", "en", None), (6, " \n\t ", "de", "b"), (7, long_text, "en", "a"),
            (8, "short", "en", "c"), (9, long_text, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.withColumns({"size": F.lit("x"), "_row": F.lit(1), "target": F.lit(2), "bits": F.lit(3)})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
