import pytest

from rollbook.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from rollbook.llm.token_ids import get_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    return str(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def piece_model():
    return str(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture
def like_a_cluster(set_conf):
    """Disable automatic broadcast joins and shrink Arrow batches so that groups span batches."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
