"""Fixtures providing a Spark session for small corpora and reference token ids from tiktoken."""

import base64
from pathlib import Path

import pytest
import tiktoken

from fareloom.llm.prefix_bpe import SPLIT_PATTERN
from fareloom.llm.queries import RANK_FILE, tokenizer_path


@pytest.fixture(scope="session")
def session(spark):
    """Use three shuffle partitions, no coalescing and no auto-broadcast to distribute small data."""
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", "3")
    test_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    test_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return test_session


@pytest.fixture(scope="session")
def rank_file():
    return tokenizer_path(RANK_FILE)


@pytest.fixture(scope="session")
def expected_ids(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
