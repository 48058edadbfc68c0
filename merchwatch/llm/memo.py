"""A bounded memory of what short strings encode to, and tokenizers that the tasks of one Python worker share."""

import ctypes
import os
from contextlib import suppress

import pyarrow as pa

_memos: dict = {}


class Memo(dict):
    """Results by string. encode takes a list of strings and returns their results.

    Texts repeat most of their words, so a tokenizer sees each word once for as long as it is remembered. When the
    memory is full it is emptied and fills anew. A task empties it when it ends, as the worker lives on.
    """

    def __init__(self, encode, most: int = 250_000):
        super().__init__()
        self.encode, self.most = encode, most

    def learn(self, found: set) -> None:
        """Make sure that all of these strings are known."""
        if len(self) + len(found) > self.most:
            new = found.difference(self)
            if len(self) + len(new) > self.most:
                self.clear()
                new = found
        else:
            new = found.difference(self)
        if new:
            new = list(new)
            self.update(zip(new, self.encode(new), strict=True))


def shared(key, make):
    """What make() returns, made once in a worker for each key."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
    if key not in _memos:
        _memos[key] = make()
    return _memos[key]


def release() -> None:
    """Give freed memory back to the system at the end of a task, as its worker lives on."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):  # only some C libraries have this
        ctypes.CDLL(None).malloc_trim(0)
