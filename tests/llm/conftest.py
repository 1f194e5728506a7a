import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def text_docs(spark: SparkSession):
    """Makes a document table; its extra columns carry the names of results."""

    def make(rows):
        full = [(i, t, "en", "web", 7, "x", 1.5) for i, t in rows]
        schema = "doc_id long, text string, lang string, source string, n_tokens long, score string, prediction double"
        return spark.createDataFrame(full, schema)

    return make


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder")
    return lambda name: os.path.join(folder, name)
