"""Objects that every task needs, sent once to each executor."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, SparkContext, cloudpickle


def share(context: SparkContext, value: Any) -> Broadcast:
    """Broadcast ``value`` together with its class, which executors need not have installed."""
    return context.broadcast([cloudpickle.dumps(value)])


def shared(box: Broadcast) -> Any:
    """The value of ``share``, unpacked once in each Python process and kept for its later tasks."""
    if isinstance(box.value[0], bytes):
        box.value[0] = pickle.loads(box.value[0])
    return box.value[0]
