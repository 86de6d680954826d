"""Memory management for executor-side code."""

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory so workers reused across tasks do not retain their peak allocation.

    Arrow has its own memory pool, while numpy and Python use the system allocator.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
