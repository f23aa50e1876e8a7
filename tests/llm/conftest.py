import os

import pytest

ODD_TEXTS = [None, "", " ", "\n\n", "word", "one two three four", "İstanbul ß é 梦 🙂", "same same same same same same same", "a" * 5000, "7 " * 3000, "x▁y  z\t q\r\n"]


@pytest.fixture(scope="session", autouse=True)
def shared_folder(spark, tmp_path_factory):
    spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: odd texts twice over, repeated and missing ids, and columns named like results."""
    rows = [(k % 9 or None, t, "en", None, 0, "x", 1.5) for k, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words string, score double")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
