from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from shelfrank.llm import batches
from shelfrank.llm.queries import resolve_vocabulary_file


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the batching limits so small test tables produce many chunks and partial counts."""
    monkeypatch.setattr(batches, "CHUNK_BYTES", 5_000)
    monkeypatch.setattr(batches, "HELD_COUNTS", 500)


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a full text's token IDs from the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
