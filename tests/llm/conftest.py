from __future__ import annotations

import pytest

from ledgerline.llm.dedup.near import BLOCK_BYTES
from ledgerline.llm.queries import standard_tokenizer
from tests.support import NO_BROADCAST_CONFIG, SMALL_GROUP_CONFIG, create_session


@pytest.fixture(scope="session")
def tokenizer():
    return standard_tokenizer()


@pytest.fixture(scope="session")
def huge(spark):
    """Return a session that simulates large tables by disabling broadcasts and splitting groups."""
    return create_session(
        spark, SMALL_GROUP_CONFIG | NO_BROADCAST_CONFIG | {BLOCK_BYTES.key: 12_000}
    )


@pytest.fixture(params=["spark", "huge"])
def any_size(request):
    return request.getfixturevalue(request.param)
