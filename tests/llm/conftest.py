import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


#: Documents made up for the tests, with the cases that real tables hold now and then.
ODD_TEXTS = [None, "", "   \n\t ", "one", "Ünï cödé ✓ 日本語", "same text here again", "same text here again", "x" * 70_000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, a repeated row, a NULL in every column, and columns whose names operations use themselves."""
    rows = [(i, text, "en" if i % 2 else None, "a", 0, 0.5) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[3], (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, kept int, region double")
