import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="llm-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    """Writes rows as tables of a data folder and gives its path."""

    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, start int"


@pytest.fixture
def corpus(folder):
    """A data folder whose documents have the given (doc_id, text) and further columns that queries must ignore."""

    def write(rows, **tables):
        return folder(documents=([(i, t, None, "s", 1, 0.5, 1) for i, t in rows], DOCUMENTS), **tables)

    return write
