"""Fixtures for the public BPE vocabulary and its reference tiktoken encoder."""

import pytest
import tiktoken

from studymart.llm.byte_bpe import SPLIT_PATTERN, load_ranks


@pytest.fixture(scope="session")
def ranks():
    return load_ranks()


@pytest.fixture(scope="session")
def library_encoder(ranks):
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
