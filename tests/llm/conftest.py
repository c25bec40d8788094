import pyarrow.parquet as pq
import pytest

from wardline.llm.parcels import DIRECT_SHARDS
from wardline.llm.tasks import BLOCK_BYTES


@pytest.fixture
def small_blocks(configure):
    """Lower the block size so that even a tiny corpus is split into many blocks, shards and slices."""
    configure({BLOCK_BYTES.key: 8192})


@pytest.fixture
def through_relays(small_blocks, configure):
    """Force records to be pre-aggregated before they reach the shards, as they are for a very large corpus."""
    configure({DIRECT_SHARDS.key: 0})


@pytest.fixture(scope="session")
def given_documents(medium_data):
    return pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
