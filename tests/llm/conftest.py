import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """Reads a file of the folder that TOKENIZER_DIR names."""

    def read(name: str) -> bytes:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            return f.read()

    return read


@pytest.fixture()
def texts(spark):
    """Documents from a list of texts, with ids from 1 on and a column named like a result."""

    def make(values, **more):
        rows = [(i, v, "kept?") for i, v in enumerate(values, 1)]
        return spark.createDataFrame(rows, f"doc_id long, text string, {more.get('clash', 'other')} string")

    return make
