import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    return SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config(
        "spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-")).config(
        "spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC").getOrCreate()


@pytest.fixture(scope="session")
def vocabulary():
    from starforge.llm.sentencepiece_nbest import load_vocabulary

    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
